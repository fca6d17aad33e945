"""Readers for dumps and edit feeds from text files, Parquet tables or streams."""
