"""Shared utilities for the corpus operators: text batching, ragged arrays, sampling and small linear models."""
