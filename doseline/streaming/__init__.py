"""Structured Streaming jobs for inbox ingestion, incremental mart updates, and data quality and delivery monitoring.

None of these jobs uses a watermark, because a correction can arrive months late and still supersede a stored record.
"""
