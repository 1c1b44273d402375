"""Column expressions and executor-side Arrow/NumPy conversions."""
