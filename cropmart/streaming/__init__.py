"""Structured Streaming jobs that read Parquet files as they arrive and incrementally update warehouse tables."""
