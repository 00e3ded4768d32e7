"""Streaming jobs that update tables incrementally.

Readings can arrive months late and must still be included, so no watermark would let Spark safely
evict state. Each stream therefore keeps its state in its output tables and merges every
micro-batch into them. The `stream_*` functions replay a stored table through such a stream; pass the
same `merge_*` function to `runner.start` to consume a live source.
"""
