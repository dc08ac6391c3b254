"""Column expressions: text cleaning, number and period parsing, rounding, calendar."""
