"""Batch jobs.

Most have two parts: a DataFrame transformation that holds the logic, and a named query
``(spark, tables_dir)`` that applies it to a directory of Parquet tables. A module ending in
``_sql`` is the DuckDB SQL reference implementation that tests compare the matching module against.
"""
