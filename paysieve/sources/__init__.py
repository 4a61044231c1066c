"""Reading and writing tables, daily files and stored lookups."""
