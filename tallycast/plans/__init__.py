"""Queries and end-to-end jobs, one module per domain.

A query takes a session and a folder of Parquet tables and returns a DataFrame. A job (``run_*``)
takes its input and an output folder, writes its reports and models there, and returns its main
result. Each ``*_sql`` module holds the DuckDB SQL equivalents of the corresponding module's queries.
"""
