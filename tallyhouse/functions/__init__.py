"""Column expressions that use only built-in Spark functions. Malformed strings parse to null."""
