"""Readers and writers for Parquet tables, CSV files, topics and the persisted model."""
