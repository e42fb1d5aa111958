"""Predefined queries over a directory of input tables stored as ``<table>.parquet``.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. It runs an operator or a job with
the settings in :mod:`dockroutes.queries.standard`; job output is written to a new scratch
directory. Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the query
provides a DuckDB reference query, and the tests verify that both return the same rows.
"""
