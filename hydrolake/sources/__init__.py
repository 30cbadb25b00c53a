"""Readers and writers for Bronze files, Parquet tables, the catalog and snapshots."""
