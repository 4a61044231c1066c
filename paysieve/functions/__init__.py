"""Column expressions. Each takes the names of its input columns and runs inside the JVM."""
