"""Readers and writers for Parquet stores, relational databases and JSON exports."""
