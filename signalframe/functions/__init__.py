"""Column builders evaluated inside Spark's generated code."""
