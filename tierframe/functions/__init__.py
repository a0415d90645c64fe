"""Column expressions: times, text and paths."""
