"""Materialized results that are updated incrementally from new data instead of fully rebuilt."""
