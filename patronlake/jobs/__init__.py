"""Batch jobs that read from folders and write the bronze, silver and gold layers."""
