"""Composite need indices, rankings, robustness checks and spatial statistics on Apache Spark."""

__version__ = "0.1.0"
