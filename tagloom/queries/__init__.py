"""Predefined reports and job runs over a folder containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Where the result can be expressed in SQL,
a constant next to the query holds the equivalent DuckDB SQL, and the tests compare the two. Queries
that run a job with file output give it a new folder under ``spark.checkpoint.dir``.
"""
