"""Generic DataFrame transformations used to build the domain jobs."""
