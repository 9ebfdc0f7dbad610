"""Structured Streaming jobs that incrementally update tables as files arrive in a landing zone.

Records can arrive days or weeks late, so no job sets a watermark and late data is never dropped.
Every job can be stopped at any point and restarted without losing or duplicating rows.
"""
