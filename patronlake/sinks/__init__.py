"""Sinks for overwriting output directories and upserting into tables."""
