"""Value-level utilities: SQL expressions, deterministic random values and NumPy task helpers."""
