"""Batch jobs: each reads its tables, composes operators, writes its outputs and returns its result.

Most jobs take ``(spark, data_dir)``, where ``data_dir`` contains one ``<table>.parquet`` file or directory
per table. Jobs that write output also take ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB reference queries for the tests.
"""
