"""All jobs and reports, exposed as ``(spark, data_dir)`` functions over a directory of input tables.

Queries that write create a new store in the shared directory and return rows read back from it; the
input is never modified. Where a query's result for its default arguments can be expressed in plain
SQL, an adjacent ``<NAME>_SQL`` constant holds the DuckDB equivalent, which the tests use as the
reference result.
"""
