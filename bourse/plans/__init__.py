"""End-to-end jobs over a data folder: each takes ``(spark, folder)``.

A folder holds the market tables as ``<name>.parquet``.  The functions return
DataFrames lazily; jobs that persist results take an output path.
"""
