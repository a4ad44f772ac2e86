"""Built-in jobs that run on a directory of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist data also take ``target_dir``,
which defaults to a new directory under the cluster's shared checkpoint directory.

Each module has a companion ``<module>_sql.py`` with equivalent DuckDB reference queries. The tests validate
job output against those queries.
"""
