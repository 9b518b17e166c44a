"""Analytical reports over the warehouse tables.

The data can be heavily skewed towards one collective member or one common code. Window functions here therefore
run on pre-aggregated rows, usually one per day or month, so the date range bounds the partition size.
"""
