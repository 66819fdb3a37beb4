"""Analysis and prediction of movie ratings on Apache Spark."""

__version__ = "0.1.0"
