"""Predefined queries and jobs over a directory of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` contains the tables as
``<name>.parquet``, and returns a DataFrame. Jobs write to a new scratch directory and read their
results back from it, so a query never modifies existing data.
"""
