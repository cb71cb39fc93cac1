"""Ready-made queries: each takes a session and the folder that holds the Parquet tables.

A query that stores a table, files or a model takes an ``output_dir``; without one, it stores them
in scratch space.

A ``*_SQL`` constant beside a query states its result in DuckDB's dialect, over views named after
the tables. The tests compare the two.
"""
