"""A health insurer's clinical warehouse as PySpark jobs: bronze, silver, gold, checks and reports."""

__version__ = "0.1.0"
