"""Batch jobs. Every function with the signature ``(spark, data_dir, ...)`` is a CLI job."""
