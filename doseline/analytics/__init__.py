"""Vaccination programme reports built on the deduplicated events."""
