"""Readers and writers for map XML, text files and Parquet tables."""
