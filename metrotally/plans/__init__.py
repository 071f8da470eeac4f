"""Complete jobs.  Each public job takes ``(spark, source_dir)``, reads the raw
tables stored as Parquet in ``source_dir`` and returns its result."""
