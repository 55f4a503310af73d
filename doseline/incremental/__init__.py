"""Incremental mart updates that produce the same results as a full rebuild at a fraction of the cost."""
