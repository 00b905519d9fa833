"""Extraction, cleaning and analysis of online-shop data on Apache Spark."""

__version__ = "0.2.0"
