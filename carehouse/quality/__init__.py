"""Data quality checks and diagnostic reports for check failures."""
