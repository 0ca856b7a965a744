"""Data quality checks for the source, staging and warehouse layers."""
