"""Data lake table definitions, Spark catalog registration and exploration tools."""
