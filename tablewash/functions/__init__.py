"""Column expressions: text matching, dates, exact arithmetic and labels."""
