"""Readers and writers: Parquet tables, CSV files, versioned tables and the model store."""

from valora.sources.tables import read_table

__all__ = ["read_table"]
