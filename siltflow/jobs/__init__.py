"""Built-in jobs. Each takes ``(spark, data_dir)``, runs on the archive in ``data_dir`` and returns a DataFrame.

Each module has a companion ``*_sql`` module with DuckDB reference queries that define the expected results.
The tests compare job output against them.
"""
