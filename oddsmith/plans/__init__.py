"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables, models or
reports also take a ``workspace`` directory, which defaults to a new one in the cluster's shared
directory.

Each module has a companion ``<module>_sql`` with independent reference implementations in DuckDB
SQL, for the queries that SQL can express. The tests compare the two.
"""
