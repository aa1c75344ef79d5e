"""Service-order reporting and analytics for an electricity distributor, on PySpark."""

__version__ = "0.1.0"
