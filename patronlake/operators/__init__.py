"""Reusable DataFrame operators that preserve parallelism on large and skewed input."""
