"""Entry points for every table and job, each with the signature ``(spark, data_dir)``.

The data directory contains the tables in :data:`deedbook.schemas.TABLES` as ``<name>.parquet``.
Queries that can be expressed in SQL have a reference implementation in ``sql/<query>.sql``, and
the tests compare the two results.
"""
