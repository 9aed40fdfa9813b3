"""Parquet table storage and recovery from interrupted writes."""
