"""Data quality checks for every layer, the suite that runs them, and feed quality reports."""
