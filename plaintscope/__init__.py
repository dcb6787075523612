"""Analytics for consumer complaints about financial firms, built on PySpark."""

__version__ = "0.1.0"
