"""Pseudorandom values derived from each row's key, so results are deterministic across partitioning and task retries."""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    conv,
    get,
    greatest,
    lit,
    lpad,
    md5,
    pmod,
    regexp_replace,
    size,
    substring,
    translate,
    when,
    xxhash64,
)

from doseline.functions.patients import NO_CHECK_DIGIT, compute_check_digit
from doseline.functions.text import first_matching_label

_BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"

# Uppercase letters and digits, excluding I, O, 0 and 1, which are easily misread on a vial.
BATCH_ALPHABET = "ABCDEFGHJKLMNPQRSTUVWXYZ23456789"


@dataclass(frozen=True)
class SeededSampler:
    """Samples values using the per-row seed in column ``key``. Samples with different salts are independent."""

    key: str

    def below(self, salt: str, upper_bound: Column | int) -> Column:
        """Sample an integer from 0 (inclusive) to ``upper_bound`` (exclusive)."""
        return pmod(xxhash64(self.key, lit(salt)), upper_bound)

    def between(self, salt: str, min_value: int, max_value: int) -> Column:
        return self.below(salt, max_value - min_value + 1) + min_value

    def entry(self, salt: str, array_col: Column | str) -> Column:
        """Sample one element of an array, or return null if the array is empty."""
        return get(
            array_col, self.below(salt, greatest(size(array_col), lit(1))).cast("int")
        )

    def weighted(self, salt: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        sample = self.below(salt, sum(weights.values()))
        thresholds = zip(weights, accumulate(weights.values()))
        return first_matching_label(
            [(value, sample < threshold) for value, threshold in thresholds], None
        )

    def batch_number(self, salt: str, length: int = 8) -> Column:
        digits = lpad(
            conv(self.below(salt, len(_BASE_32) ** length), 10, len(_BASE_32)),
            length,
            "0",
        )
        return translate(digits, _BASE_32, BATCH_ALPHABET)

    def usable_stem(self, salt: str, stem: Column) -> Column:
        """Return the nine-digit ``stem``, resampling its last digit if it has no valid check digit.

        Any other last digit yields a stem with a valid check digit.
        """
        replacement_digit = pmod(
            substring(stem, 9, 1).cast("int") + self.between(salt, 1, 9), 10
        )
        resampled_stem = concat(substring(stem, 1, 8), replacement_digit.cast("string"))
        return when(
            compute_check_digit(stem) == NO_CHECK_DIGIT, resampled_stem
        ).otherwise(stem)


def uuid_of(*cols: Column) -> Column:
    """Build a deterministic UUID in version 4 format from 120 bits of the MD5 hash of ``cols``."""
    digest = md5(concat_ws("/", *cols))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
