"""Batch, streaming and ML jobs built on vanilla PySpark."""

__version__ = "0.2.0"
