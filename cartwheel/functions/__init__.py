"""Column expressions: field casts, table naming and time gaps."""
