"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains one ``<table>.parquet`` file or directory per input table. A query that also
writes tables or models saves them to a new directory under ``spark.checkpoint.dir``; call the
underlying job to set the output path. The ``*_sql`` modules reimplement the deterministic queries
in DuckDB SQL, and the tests compare the results.
"""
