"""Readers for CSV, Parquet, text lines, literal rows and SQL over named tables."""
