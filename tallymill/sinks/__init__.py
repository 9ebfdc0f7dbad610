"""Writers for reports and incrementally loaded tables. None of them overwrites data."""
