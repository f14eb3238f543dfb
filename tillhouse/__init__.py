"""A sales warehouse for online shops, built and queried with PySpark."""

__version__ = "0.1.0"
