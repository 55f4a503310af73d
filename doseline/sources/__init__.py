"""Data sources and sinks: feed file directories, file bundles, datasets and versioned tables."""
