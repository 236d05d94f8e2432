"""Readers for raw call files and for folders of Parquet tables."""
