"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A data directory contains the tables in ``clickloom.schemas.TABLE_SCHEMAS`` as ``NAME.parquet``. Queries that write
output use a new directory under ``spark.checkpoint.dir``; call the underlying jobs and streams to set the output path.
"""
