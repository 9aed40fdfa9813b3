"""Predefined jobs and reports that run on a directory of landing tables.

Each plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that write tables also take an
``output`` directory, which defaults to a new one under the session's shared directory. Plans with exact
results have a DuckDB SQL reference query in a sibling ``*_sql`` module, which the tests compare against.
"""
