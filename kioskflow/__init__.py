"""Order forecasting and dispatch analytics for a distributor of periodicals, on Apache Spark."""

__version__ = "0.1.0"
