"""Column expressions: arithmetic, dates, text and statistics."""
