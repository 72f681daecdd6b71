"""Readers for the survey inputs: declared-schema Parquet tables and headered CSV files."""
