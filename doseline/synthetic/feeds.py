"""Generate synthetic vaccination records and feed files from feed requests.

A request has a ``request_id``, a ``vaccine_type``, an ``org_code``, ``num_records`` and ``requested_at``. Codes come
from the vaccine types table, and names, postcodes, sites and units from the value pools table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_add,
    explode,
    least,
    lit,
    make_dt_interval,
    octet_length,
    sequence,
    to_json,
    xxhash64,
)

from doseline.functions.code_lists import entry_for_dose
from doseline.functions.evaluation import with_columns_evaluated_once
from doseline.functions.file_names import (
    DEFAULT_SENDER,
    feed_file_name,
    is_valid_file_name,
)
from doseline.functions.patients import compute_check_digit
from doseline.functions.times import compact_text, day_of, time_literal
from doseline.layout import FIELD_NAMES, ORGANIZATION_CODE_URI
from doseline.operators.numbering import with_global_row_number
from doseline.operators.skew import MAX_BROADCAST_BYTES, lookup_small
from doseline.session import distribute_work
from doseline.sources.feed_writer import write_single_file_feeds
from doseline.synthetic.draws import SeededSampler, uuid_of

DEFAULT_RECORDS = 200

# Distributions of dose numbers and actions, in percent.
DOSE_WEIGHTS = {"1": 50, "2": 30, "3": 20}
ACTION_WEIGHTS = {"new": 85, "update": 10, "delete": 5}

BIRTH_YEARS = (1940, 2020)
MAX_DAYS_AGO = 90
SHELF_LIFE_DAYS = 365

# Maps each sampled column to its source value pool.
_POOL_BY_COLUMN = {
    "forename": "forename",
    "surname": "surname",
    "staff_forename": "forename",
    "staff_surname": "surname",
    "postcode": "postcode",
    "site": "site_code",
    "body_site": "body_site",
    "dose_unit": "dose_unit",
}

_RECORDS_PER_CHUNK = 2_000
_SAMPLER = SeededSampler("record_seed")


@dataclass(frozen=True)
class Choice:
    """Overrides for the sampled dose, action and event time, applied to all records of a request.

    Each is a literal or a column expression over the requests. A null event time falls back to the sampled value.
    """

    dose: int | Column = 1
    action: str | Column = "new"
    given_at: datetime | Column | None = None


@dataclass(frozen=True)
class FeedGenerator:
    """Generates records from the two lookup tables. Output is deterministic for the same seed and requests."""

    vaccine_types: DataFrame
    value_pools: DataFrame
    seed: int = 0
    choice: Choice | None = None

    def refused(self, requests: DataFrame) -> DataFrame:
        """Return the rejected requests, which produce no file: those with an unknown vaccine type, and those whose
        file name would be a path or too long."""
        unknown_type_df = lookup_small(
            requests.filter(_has_plain_name()),
            self.vaccine_types,
            ["vaccine_type"],
            "left_anti",
        )
        return unknown_type_df.union(requests.filter(~_has_plain_name()))

    def records(self, requests: DataFrame) -> DataFrame:
        """Generate records for known vaccine types, with the request columns, ``record_no`` and the 34 feed fields."""
        return self._records(self._accepted(requests), requests.columns)

    def write_files(self, requests: DataFrame, location: str) -> DataFrame:
        """Write the records to conventionally named files and return each ``file_name`` with its ``vaccine_type``.

        Requests that resolve to the same name share a file. A request for zero records still gets a file with a header.
        """
        accepted_df = self._accepted(requests.filter(_has_plain_name())).withColumn(
            "file_name", _file_name()
        )
        feeds_df = accepted_df.groupBy("file_name").agg(
            F.min("vaccine_type").alias("vaccine_type")
        )
        write_single_file_feeds(
            self._records(accepted_df, ["file_name"]), feeds_df, location
        )
        return feeds_df

    def _accepted(self, requests: DataFrame) -> DataFrame:
        return lookup_small(requests, self.vaccine_types, ["vaccine_type"], "inner")

    def _records(
        self, accepted: DataFrame, passthrough_columns: Sequence[str]
    ) -> DataFrame:
        seed_columns = (lit(self.seed), col("request_id"), col("record_no"))
        records = _explode_requests(accepted).withColumn(
            _SAMPLER.key, xxhash64(*seed_columns)
        )
        records = _with_pool_samples(records, self.value_pools)
        identifiers = {
            "unique_id": uuid_of(*seed_columns),
            "stem": _SAMPLER.usable_stem("last digit", col("drawn_stem")),
        }
        for column_exprs in (
            _sample_shared_values(self.choice),
            identifiers,
            _patient_fields(),
            _visit_fields(),
            _product_fields(),
        ):
            records = with_columns_evaluated_once(records, column_exprs)
        return records.selectExpr(
            *passthrough_columns, "record_no", *FIELD_NAMES
        ).fillna("", list(FIELD_NAMES))


def _file_name() -> Column:
    return feed_file_name(
        col("vaccine_type"),
        coalesce("org_code", lit(DEFAULT_SENDER)),
        col("requested_at"),
    )


def _has_plain_name() -> Column:
    return is_valid_file_name(_file_name())


def _with_pool_samples(records: DataFrame, value_pools: DataFrame) -> DataFrame:
    """Add a sampled struct (``value``, ``term``) for each column in ``_POOL_BY_COLUMN``, or null if its pool is empty.

    Pool entries get row numbers in sorted order, and each record is joined on a sampled row number. A pool is
    broadcast if its measured size is small enough; larger pools have enough distinct join keys to avoid skew.
    """
    used_pools_df = value_pools.filter(col("pool_name").isin(*_POOL_BY_COLUMN.values()))
    entries_df = used_pools_df.selectExpr(
        "pool_name", "named_struct('value', pool_value, 'term', pool_term) AS entry"
    )
    numbered_df = with_global_row_number(entries_df, ["pool_name", "entry"], "entry_no")
    agg_exprs = F.min("entry_no"), count("*"), F.sum(octet_length(to_json("entry")))
    stats_by_pool = {
        pool: stats
        for pool, *stats in numbered_df.groupBy("pool_name").agg(*agg_exprs).collect()
    }
    for column_name, pool in _POOL_BY_COLUMN.items():
        first_entry_no, entry_count, size_bytes = stats_by_pool.get(pool, (0, 1, 0))
        pool_df = numbered_df.filter(col("pool_name") == pool).select(
            "entry_no", col("entry").alias(column_name)
        )
        keyed_df = records.withColumn(
            "entry_no", _SAMPLER.below(column_name, entry_count) + first_entry_no
        )
        records = keyed_df.join(
            (
                broadcast(pool_df)
                if size_bytes <= MAX_BROADCAST_BYTES
                else pool_df.hint("merge")
            ),
            "entry_no",
            "left",
        )
    return records


def _explode_requests(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per record, distributing chunks first to spread large requests across tasks."""
    sized_df = requests.withColumn(
        "wanted", coalesce("num_records", lit(DEFAULT_RECORDS)).cast("bigint")
    )
    chunk_starts = sequence(lit(1).cast("bigint"), "wanted", lit(_RECORDS_PER_CHUNK))
    chunks_df = distribute_work(
        sized_df.filter("wanted > 0").withColumn("chunk_start", explode(chunk_starts))
    )
    chunk_end = least("wanted", col("chunk_start") + _RECORDS_PER_CHUNK - 1)
    return chunks_df.withColumn(
        "record_no", explode(sequence("chunk_start", chunk_end))
    )


def _sample_shared_values(choice: Choice | None) -> dict[str, Column]:
    """Sample the values that several fields depend on, applying any overrides in ``choice``."""
    sampled_values = {
        "drawn_stem": _SAMPLER.between("patient number", 100_000_000, 999_999_998).cast(
            "string"
        ),
        "given_at": col("requested_at")
        - make_dt_interval(_SAMPLER.between("days ago", 1, MAX_DAYS_AGO)),
        "dose_sequence": _SAMPLER.weighted("dose", DOSE_WEIGHTS),
        "action_flag": _SAMPLER.weighted("action", ACTION_WEIGHTS),
        "product": _SAMPLER.entry("product", "product_list"),
        "route": _SAMPLER.entry("route", "route_list"),
    }
    if choice is None:
        return sampled_values
    given_at = (
        time_literal(choice.given_at)
        if isinstance(choice.given_at, datetime)
        else lit(choice.given_at)
    )
    return sampled_values | {
        "given_at": coalesce(given_at, sampled_values["given_at"]),
        "dose_sequence": lit(choice.dose).cast("string"),
        "action_flag": lit(choice.action),
    }


def _patient_fields() -> dict[str, Column]:
    birth_date = (
        _SAMPLER.between("birth year", *BIRTH_YEARS) * 10_000
        + _SAMPLER.between("birth month", 1, 12) * 100
        + _SAMPLER.between("birth day", 1, 28)
    )
    return {
        "nhs_number": concat("stem", compute_check_digit(col("stem")).cast("string")),
        "person_forename": col("forename.value"),
        "person_surname": col("surname.value"),
        "person_dob": birth_date.cast("string"),
        "person_gender_code": _SAMPLER.between("gender", 1, 2).cast("string"),
        "person_postcode": col("postcode.value"),
    }


def _visit_fields() -> dict[str, Column]:
    site = col("site.value")
    return {
        "date_and_time": concat(compact_text(col("given_at")), lit("00")),
        "site_code": site,
        "site_code_type_uri": lit(ORGANIZATION_CODE_URI),
        "unique_id_uri": concat_ws(
            "/", lit("https://synthetic.example"), site, lit("dose-ids")
        ),
        "performing_professional_forename": col("staff_forename.value"),
        "performing_professional_surname": col("staff_surname.value"),
        "recorded_date": compact_text(day_of("given_at")),
        "primary_source": lit("TRUE"),
        "location_code": site,
        "location_code_type_uri": lit(ORGANIZATION_CODE_URI),
    }


def _product_fields() -> dict[str, Column]:
    procedure = entry_for_dose("procedure_list", col("dose_sequence").cast("int"))
    return {
        "vaccination_procedure_code": procedure["code"],
        "vaccination_procedure_term": procedure["term"],
        "vaccine_product_code": col("product.code"),
        "vaccine_product_term": col("product.term"),
        "vaccine_manufacturer": col("product.manufacturer"),
        "batch_number": _SAMPLER.batch_number("batch"),
        "expiry_date": compact_text(date_add(day_of("given_at"), SHELF_LIFE_DAYS)),
        "site_of_vaccination_code": col("body_site.value"),
        "site_of_vaccination_term": col("body_site.term"),
        "route_of_vaccination_code": col("route.code"),
        "route_of_vaccination_term": col("route.term"),
        "dose_amount": col("product.dose_amount"),
        "dose_unit_code": col("dose_unit.value"),
        "dose_unit_term": col("dose_unit.term"),
    }
