"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

A data folder holds the input tables as ``<name>.parquet``. Queries that write output use a new
workspace under ``spark.checkpoint.dir``. If a query can be expressed in SQL, the ``<QUERY>_SQL``
constant next to it is a brute-force DuckDB reference implementation; the tests compare the two.
"""
