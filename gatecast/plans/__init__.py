"""Predefined reports, each a function of ``(spark, data_dir)`` that returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` file or directory per table. Reports that write output
also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each
``*_sql`` module reimplements the matching module's reports in DuckDB SQL as a reference for tests.
"""
