"""Column expressions: UTC calendar parts, strict text parsers, ages and search tokens."""
