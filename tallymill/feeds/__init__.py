"""Cross-feed utilities: the catalogue, data quality audits, file profiling and ad-hoc SQL."""
