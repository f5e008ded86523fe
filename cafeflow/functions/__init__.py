"""Column expressions and small DataFrame helpers used across the analyses."""
