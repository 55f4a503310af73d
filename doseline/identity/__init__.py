"""Identity resolution: determine which records and patient numbers belong to the same person."""
