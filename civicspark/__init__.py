"""City open-data analytics on Spark: feed ingestion, facts, dashboards, area index and models."""

__version__ = "0.1.0"
