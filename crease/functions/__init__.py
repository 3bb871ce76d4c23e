"""Column expressions: JSON fields, rounding bands and text."""
