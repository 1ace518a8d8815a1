"""Predefined queries over a folder of input tables.

Each takes ``(spark, folder)`` and returns a DataFrame. Queries that write output use a new
workspace in the cluster's shared folder; use :mod:`coldslate.jobs` to choose the location. Each
module has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""
