"""Readers for the Parquet input tables and landed JSON files. All schemas are explicit rather than inferred."""
