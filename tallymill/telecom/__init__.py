"""Telecom: usage records, subscribers, network quality and usage segments."""
