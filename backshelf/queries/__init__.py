"""Predefined queries over a directory of Parquet tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that runs an operator or a job with its standard
settings. Each module has a companion ``<module>_sql`` with DuckDB reference SQL for the deterministic results;
the tests validate the queries against it.
"""
