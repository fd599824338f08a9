"""Structured Streaming jobs over the input tables.

Each job checkpoints to its warehouse, processes the data that arrived since its last run and exits,
or keeps polling if ``poll_seconds`` is set. Results do not depend on arrival order or batching.
No watermark drops late rows, because snapshots are routinely loaded days after they were pulled.
"""
