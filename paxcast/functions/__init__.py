"""Column expressions for booking tables, and DuckDB spellings of the same rules."""
