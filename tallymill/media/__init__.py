"""Media: video advertising, a music catalogue and library circulation."""
