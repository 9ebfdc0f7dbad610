"""Operational analytics on Spark: load raw exports, clean, enrich, aggregate and rank."""

__version__ = "0.1.0"
