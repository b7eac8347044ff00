"""Skyledger: load, validate, query and analyse airline data with PySpark."""

__version__ = "0.2.0"
