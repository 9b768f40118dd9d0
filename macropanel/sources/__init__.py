"""Readers and writers for catalog tables, Parquet datasets, JSON payloads and versioned tables."""
