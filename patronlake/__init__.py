"""Spark pipelines that turn raw customer export archives into clean layers and business answers."""

__version__ = "0.1.0"
