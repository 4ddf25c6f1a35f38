"""Prepare, forecast and score large collections of time series on Apache Spark."""

__version__ = "0.1.0"
