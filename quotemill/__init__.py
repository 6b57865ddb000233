"""Stock-history analytics on Apache Spark: reports, ingestion, indicators, models and streaming tables."""

__version__ = "0.1.0"
