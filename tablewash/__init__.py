"""Table cleaning, data-quality checks and share-of-total reports on Apache Spark."""

__version__ = "0.1.0"
