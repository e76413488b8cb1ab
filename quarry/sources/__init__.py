"""Readers and writers: Parquet tables, CSV, JSON, fixed-width text, file listings
and load-once ingestion."""

from quarry.sources.tables import collapse_repeats, read_table

__all__ = ["collapse_repeats", "read_table"]
