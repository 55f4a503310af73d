"""Doseline builds validated, deduplicated data marts from vaccination feed files with PySpark."""

__version__ = "0.1.0"
