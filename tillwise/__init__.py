"""Transaction ingestion and member-value analytics for a retail loyalty scheme, on Apache Spark."""

__version__ = "0.1.0"
