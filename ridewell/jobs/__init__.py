"""Runnable jobs: ``job(spark, source_dir, **params) -> DataFrame``."""
