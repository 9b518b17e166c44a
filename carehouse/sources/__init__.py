"""Data sources and sinks: CSV sources, delivered files, Parquet tables and the warehouse."""
