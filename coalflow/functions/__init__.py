"""Column expressions and time windows."""
