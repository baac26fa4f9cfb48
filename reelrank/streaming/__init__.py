"""Structured Streaming jobs that update stored tables with exactly-once semantics across restarts.

No watermark is set, so late-arriving ratings are never dropped.
"""
