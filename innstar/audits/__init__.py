"""Reports on source data quality and load health."""
