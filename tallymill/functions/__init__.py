"""Column expressions that are independent of the session's ANSI mode and time zone."""
