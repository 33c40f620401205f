"""Jobs and reports, with one package per domain.

A job is built from DataFrames, sinks and a checkpoint folder. Each has an entry point taking
``(spark, tables)`` that runs it on a folder of Parquet tables and returns its output.
Each package's ``sql`` module provides equivalent DuckDB reference queries for the tests.
"""
