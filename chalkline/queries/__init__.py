"""Predefined queries that run the library against a directory of input tables.

Every query takes `(spark, data_dir)` and returns a DataFrame. Input tables are never modified:
queries that write use copies in a new directory under `spark.checkpoint.dir`. The `sql` directory
contains equivalent SQL queries used by the tests.
"""
