"""Column expressions and shared Arrow helpers for executor-side code."""
