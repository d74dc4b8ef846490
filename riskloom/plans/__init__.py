"""Credit pipelines: each public job is a function of ``(spark, source_dir)``
that reads the delivered tables from ``source_dir`` and returns a DataFrame."""
