"""Complete jobs: each reads the input tables under a data folder and returns
the job's result as a DataFrame.  Every job takes ``(spark, root)`` where
``root`` is the folder holding ``<table>.parquet``.

Modules whose jobs have a plain SQL statement of their result also carry it,
as ``*_SQL`` constants over the raw tables (DuckDB dialect), used by the test
suite as an independent check.
"""
