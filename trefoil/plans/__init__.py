"""Predefined jobs over a directory of Parquet tables (see `trefoil.sources.tables`).

Every job takes `(spark, data_dir)` and returns a DataFrame. Jobs that persist data also take
`output`, a directory dedicated to that job and input. If it is omitted, they write to a directory
in the shared checkpoint location that is cleaned up when Spark exits.

Each module has a companion `<module>_sql` with equivalent DuckDB queries. The tests use them as
the reference for the jobs' results.
"""
