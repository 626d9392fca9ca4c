"""Column expressions: time parsing, calendar parts, code labels, exact money sums."""
