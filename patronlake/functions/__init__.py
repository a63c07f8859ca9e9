"""Column expressions for the business definitions shared by all jobs."""
