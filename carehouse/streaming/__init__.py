"""Structured Streaming jobs that incrementally update warehouse tables as files arrive.

Each call processes the data that arrived since the previous call and returns, so jobs can be scheduled
without a cluster idling between runs. No job uses a watermark, so late records are never dropped.
"""
