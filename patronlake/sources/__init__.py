"""Readers for tables, landing folders, zip archives and JSON Lines."""
