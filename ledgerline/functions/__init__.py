"""Column expressions: time truncation, day ranges, type checks, money."""
