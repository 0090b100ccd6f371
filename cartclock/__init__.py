"""Warehouse pick-time analytics on Apache Spark: from raw export files to scored forecasts."""

__version__ = "0.1.0"
