"""Batch jobs: loading, enrichment, summaries, reports, quality checks and features.

Each module contains DataFrame transformations and one `(spark, data_dir)` entry point per result,
named after that result, which runs them on the tables in a directory. The matching `*_sql` module
provides reference queries in plain DuckDB SQL, which the tests compare the results against.
"""
