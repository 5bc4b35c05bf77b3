"""Predefined queries over a folder of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
output use a new folder under ``spark.checkpoint.dir`` and return the written data.

Each ``<area>_sql`` module defines the expected results of the corresponding ``<area>`` module in DuckDB SQL.
The tests compare the two; no query depends on the reference SQL.
"""
