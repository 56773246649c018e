"""Build a categorised ledger and reports from bank statements with Apache Spark."""

__version__ = "0.1.0"
