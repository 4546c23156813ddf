"""Column expressions for text, relevance grades and vectors. Each takes the names of its input columns."""
