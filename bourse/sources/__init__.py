"""Readers and writers: Parquet tables, landed CSV lines and model stores."""
