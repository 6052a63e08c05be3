"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables or models
also accept ``output_dir``; if it is omitted, their outputs are kept only until the session ends.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""
