"""Data lake metadata harvesting, profiling, scoring, valuation and identity resolution on Spark."""

__version__ = "0.1.0"
