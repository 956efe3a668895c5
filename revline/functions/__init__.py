"""Column expressions: text cleaning, parsing, weights and periods."""
