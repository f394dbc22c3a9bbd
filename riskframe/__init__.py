"""Credit-risk analytics on Spark: loan data ingestion, scoring, explainability and monitoring."""

__version__ = "0.1.0"
