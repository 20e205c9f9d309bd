"""Readers and writers for Parquet tables, CSV files, JSON reports, saved models and incrementally merged tables."""
