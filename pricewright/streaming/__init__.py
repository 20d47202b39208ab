"""Structured Streaming jobs that incrementally update stored tables.

None of them sets a watermark, so late-arriving rows are never dropped.
"""
