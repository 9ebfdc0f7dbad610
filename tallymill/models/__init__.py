"""Statistical methods shared by the domain jobs."""
