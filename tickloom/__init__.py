"""Price-series analytics on Spark: bars, indicators, direction models and their evaluation."""

__version__ = "0.1.0"
