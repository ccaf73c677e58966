"""Predefined jobs that run on a folder of Parquet tables with default settings.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that write output use a new
scratch folder; to choose the paths, call the underlying job in ``shelfrank.plans`` or
``shelfrank.streaming``. Each query that can be expressed in SQL is followed by a DuckDB reference
statement named ``<QUERY>_SQL``, and the tests check that their results match.
"""
