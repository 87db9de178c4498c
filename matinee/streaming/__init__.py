"""Structured Streaming jobs.

Each job takes streaming DataFrames and an ``output_path``, and returns the started query. Checkpoints are
stored under ``output_path``, so a restarted job resumes without losing or duplicating input. By default a
query processes the available data and stops; ``trigger_interval="1 minute"`` keeps it running.

There is no watermark by default, so state is stored in RocksDB. Jobs whose state grows with the stream
accept a ``watermark_delay`` argument that bounds it, at the cost of dropping late data.
Stored tables are bucketed by user or by movie, and each micro-batch reads only the buckets it needs.
"""
