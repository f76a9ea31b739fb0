"""Property-sales analytics on Apache Spark: cleaning, KPIs, statistics and models."""

__version__ = "0.1.0"
