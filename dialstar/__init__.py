"""A telecom data warehouse on Apache Spark: staging, a star schema, checks, KPIs and models."""

__version__ = "0.1.0"
