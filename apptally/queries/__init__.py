"""Named queries that expose every job and report as a function of `(spark, folder)`.

The folder holds a dataset: a static export with one `NAME.parquet` per input table. Queries never
modify it. Jobs that write run against a copy in a `Sandbox` and return the data they wrote.

Where a result can be expressed in SQL, the `NAME_SQL` constant next to the query defines it in
the DuckDB dialect. The tests check the query against this independent reference implementation.
"""
