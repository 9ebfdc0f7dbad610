"""Query plan utilities: size estimation, lineage truncation and lazily built reports."""
