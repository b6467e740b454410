"""Readers and writers for Parquet tables, landing files, exports and relational databases."""
