"""Data quality checks for malformed, invalid, duplicate or silently dropped snapshot data."""
