"""Build and maintain a retail star-schema warehouse with PySpark."""

__version__ = "0.1.0"
