"""File delivery tracking: manifests, the file event log, and reports on files and their format."""
