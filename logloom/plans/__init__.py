"""Predefined queries with the signature ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a directory containing the Parquet tables defined in ``logloom.sources.tables``. Queries
that write data use the session's shared scratch directory and return the results read back from it.
"""
