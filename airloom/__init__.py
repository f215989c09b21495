"""Airloom: ingestion, reporting and ozone forecasting for air-quality networks on Apache Spark."""

__version__ = "0.1.0"
