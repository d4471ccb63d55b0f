"""Profiling, feature engineering and validated price models for flat resales, on Apache Spark."""

__version__ = "0.1.0"
