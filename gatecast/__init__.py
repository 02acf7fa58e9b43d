"""Forecast the arrival delay of flights at take-off, with Spark."""

__version__ = "0.1.0"
