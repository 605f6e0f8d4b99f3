"""Predefined queries over the landing tables, each a function of `(spark, data_dir)`.

They run the operators and jobs on the tables in `sources.tables` with the default settings.
Queries that write tables use a new directory under `spark.checkpoint.dir`. Each module has a
companion `_sql` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
