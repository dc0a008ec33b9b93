"""Continuous loads with Structured Streaming.

None of them sets a watermark, because late-arriving rows must be loaded rather than dropped. Every
batch handler is idempotent, so Spark can safely replay a micro-batch after a restart.
"""
