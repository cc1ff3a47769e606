"""Payment analytics on Apache Spark: lake layers, quality checks, reports and streaming jobs."""

__version__ = "0.1.0"
