"""Column expressions, implemented with built-in Spark functions unless noted otherwise."""
