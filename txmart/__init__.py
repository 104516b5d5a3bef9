"""A payments warehouse on Spark: ingestion, a star schema, data quality checks, reports and streaming monitors."""

__version__ = "0.1.0"
