"""Batch jobs for the lake: file landing, ingestion, model rebuilds and raw table maintenance."""
