"""Column expressions and shared NumPy helpers that run inside tasks."""
