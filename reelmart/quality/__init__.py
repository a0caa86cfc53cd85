"""Data tests, the data quality report and raw table profiling."""
