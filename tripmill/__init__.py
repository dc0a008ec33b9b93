"""Tripmill: ingestion, validation, warehousing and reporting of ride and movie data on Spark."""

__version__ = "0.1.0"
