"""Lookups into a vaccine type's code lists."""

from pyspark.sql import Column
from pyspark.sql.functions import get, least, size, when


def entry_for_dose(entries: Column | str, dose_number: Column) -> Column:
    """Return the entry for a 1-based dose number, clamped to the last entry. Dose numbers below 1 return null."""
    return when(dose_number >= 1, get(entries, least(dose_number, size(entries)) - 1))
