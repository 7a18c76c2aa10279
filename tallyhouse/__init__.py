"""Warehouse models and product analytics on PySpark."""

__version__ = "0.1.0"
