"""Batch jobs. Each takes ``(spark, data_dir)`` plus keyword options and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Jobs that write output also take
``store_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide equivalent DuckDB queries as independent reference implementations for the tests.
"""
