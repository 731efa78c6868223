"""Predefined queries over a dataset directory, each a function of ``(spark, sf_dir)``.

Queries that write tables or files use a new directory in the shared workspace. Where a query can be
expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds its DuckDB reference SQL, and the tests
compare the two results.
"""
