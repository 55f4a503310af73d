"""Data models: DataFrame transformations that turn raw records into events and marts."""
