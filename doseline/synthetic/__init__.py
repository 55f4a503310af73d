"""Well-formed synthetic vaccination feeds of any size, for testing a lake without real patient data."""
