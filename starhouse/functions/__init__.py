"""Column expressions: safe text parsing, calendar parts and report formatting."""
