"""Retail: online orders, store order files, scorecards and return risk."""
