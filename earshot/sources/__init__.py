"""Readers and writers for Parquet tables, TSV files, CSV reports and persisted state."""
