"""Readers and writers: Parquet tables, sparse text, CSV text, IDX files, array shards."""

from classica.sources.tables import read_table

__all__ = ["read_table"]
