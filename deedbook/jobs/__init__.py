"""Idempotent batch jobs. Each module exposes ``run(spark, source, target)``."""
