"""Data sources and sinks: topics, Parquet tables, databases and time-series stores."""
