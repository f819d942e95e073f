"""Batch jobs. Each reads its inputs, applies operators, writes any outputs and returns its result.

A job takes the Spark session and the directory of input tables. Jobs that write output also take
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules contain equivalent DuckDB queries, used to verify the results independently.
"""
