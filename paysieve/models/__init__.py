"""Tree ensemble training, persistence, scoring and explanation."""
