"""Output sinks: report files and Parquet tables with atomic commits."""
