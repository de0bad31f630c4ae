"""Ready-to-run queries over a directory of Parquet tables.

Every public plan takes ``(spark, data_dir)`` and returns a DataFrame. Plans that persist data write
to a new subdirectory of the session's shared directory and return the result read back from it.
Each ``*_sql`` module contains the DuckDB reference queries for the corresponding plan module.
"""
