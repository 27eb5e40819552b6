"""Merge request pipelines: the monthly report and its outputs, table sync, and flow metrics."""
