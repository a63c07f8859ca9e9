"""Structured Streaming jobs for the medallion layers, business answers and data quality checks."""
