"""Readers and writers for text, Parquet, JSON Lines, databases, the catalog and scratch storage."""
