"""Column expressions and their NumPy equivalents."""
