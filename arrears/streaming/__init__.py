"""Incremental versions of the staging and reports with Structured Streaming.

Feeds arrive as Parquet files (``<feed>*.parquet`` in a landing folder), in any
batches and any order.  Every query keeps its progress in a checkpoint folder,
so it can be stopped and restarted at any point without losing or repeating
rows.
"""
