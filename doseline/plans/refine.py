"""Stage, parse, validate and deduplicate raw records into one valid record per event.

The first three steps keep every row and need no shuffle. Deduplication shuffles once, on the event ID.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, length, lit, lower

from doseline.functions.evaluation import evaluate_once
from doseline.functions.file_names import extract_vaccine_type
from doseline.functions.parsing import PARSERS
from doseline.functions.text import first_matching_label, is_missing
from doseline.functions.times import day_of
from doseline.layout import ACTIONS, FIELDS, GENDER_CODES, LINEAGE, LOAD_ORDER
from doseline.operators.ranking import last_per_key
from doseline.operators.sifting import sift_repeated

VALID = "valid"
MISSING_MANDATORY = "missing_mandatory"
UPSERT_ACTIONS = ("new", "update")

# Fields whose raw string value is replaced during parsing.
RETYPED_FIELDS = tuple(
    field
    for field in FIELDS
    if field.sql_type != "string" or field.name == "action_flag"
)

# Columns that determine which record is kept when an event is deduplicated.
PRECEDENCE_COLUMNS = ("unique_id", "action_flag", "vaccination_datetime", *LOAD_ORDER)


def stage(raw_df: DataFrame) -> DataFrame:
    """Rename raw columns to their staging names, leaving values unchanged."""
    return raw_df.selectExpr(
        *LINEAGE, *[f"{field.name} AS {field.staged_name}" for field in FIELDS]
    )


@cache
def _typed_columns() -> dict[str, Column]:
    typed_fields = [field for field in FIELDS if field.sql_type in PARSERS]
    parsed_cols = {
        field.staged_name: PARSERS[field.sql_type](col(field.staged_name))
        for field in typed_fields
    }
    return parsed_cols | {"action_flag": lower("action_flag")}


def parse(staged_df: DataFrame) -> DataFrame:
    """Parse the dates, event time, source flag and dose values, and lowercase the action flag.

    Unparseable values become null, so a single malformed record cannot fail the build. Columns outside the feed
    schema are passed through.
    """
    typed_names = {field.staged_name: field.typed_name for field in RETYPED_FIELDS}
    return staged_df.withColumns(_typed_columns()).withColumnsRenamed(typed_names)


@cache
def validation_rules() -> tuple[tuple[str, Column], ...]:
    """Return the rules for parsed records as (status, failure condition) pairs. Rules are numbered by position."""
    return (
        (MISSING_MANDATORY, is_missing("nhs_number")),
        ("invalid_nhs_number_length", length("nhs_number") != 10),
        (MISSING_MANDATORY, is_missing("person_forename")),
        (MISSING_MANDATORY, is_missing("person_surname")),
        ("invalid_dob", isnull("person_dob")),
        ("invalid_gender_code", ~col("person_gender_code").isin(*GENDER_CODES)),
        (MISSING_MANDATORY, is_missing("person_postcode")),
        ("invalid_datetime", isnull("vaccination_datetime")),
        (MISSING_MANDATORY, is_missing("site_code")),
        (MISSING_MANDATORY, is_missing("unique_id")),
        ("invalid_action_flag", ~col("action_flag").isin(*ACTIONS)),
        ("invalid_primary_source", isnull("primary_source")),
        (MISSING_MANDATORY, is_missing("vaccination_procedure_code")),
        ("invalid_dose_sequence", isnull("dose_sequence")),
        (MISSING_MANDATORY, is_missing("location_code")),
    )


def validate(parsed_df: DataFrame) -> DataFrame:
    """Label each record as ``valid`` or with the status of its first failed rule."""
    return parsed_df.withColumn(
        "validation_status",
        evaluate_once(first_matching_label(validation_rules(), VALID)),
    )


def build_validated_records(raw_df: DataFrame) -> DataFrame:
    """Stage, parse and validate raw records."""
    return validate(parse(stage(raw_df)))


def filter_change_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid records that have an action flag: new, update or delete."""
    return validated_df.filter(
        (col("validation_status") == VALID) & isnotnull("action_flag")
    )


def filter_upsert_records(validated_df: DataFrame) -> DataFrame:
    """Return the valid new and update records."""
    return validated_df.filter(
        (col("validation_status") == VALID) & col("action_flag").isin(*UPSERT_ACTIONS)
    )


def precedence_order() -> list[Column]:
    """Return the sort keys that rank an event's upsert records; the highest values take precedence.

    Updates outrank new records regardless of timestamps. Ties are broken by latest event time, then latest load.
    """
    return [
        col("action_flag") == "update",
        *map(col, ("vaccination_datetime", *LOAD_ORDER)),
    ]


def deduplicate_by_precedence(upserts_df: DataFrame) -> DataFrame:
    """Return the highest-precedence upsert record for each ``unique_id``."""
    return last_per_key(upserts_df, ["unique_id"], precedence_order())


def deduplicate(validated_df: DataFrame) -> DataFrame:
    """Deduplicate validated records to one per event.

    Deletes and invalid records are dropped before ranking, so they never remove an event: a new record followed by
    a delete is kept. Use ``doseline.plans.changes.apply_change_log`` to apply deletes.
    """
    return _with_rank_one(
        deduplicate_by_precedence(filter_upsert_records(validated_df))
    )


def deduplicate_stored(validated_df: DataFrame) -> DataFrame:
    """Deduplicate a materialized table that is cheaper to rescan than to shuffle. Equivalent to ``deduplicate``.

    Records whose ID occurs only once skip the shuffle. Only the remaining records are shuffled and ranked.
    """
    duplicates_df, unique_df = sift_repeated(
        filter_upsert_records(validated_df), ["unique_id"]
    )
    return _with_rank_one(
        unique_df.unionByName(deduplicate_by_precedence(duplicates_df))
    )


def _with_rank_one(deduplicated_df: DataFrame) -> DataFrame:
    return deduplicated_df.withColumn("_row_rank", lit(1).cast("bigint"))


def build_current_events(raw_df: DataFrame) -> DataFrame:
    """Stage, parse, validate and deduplicate raw records, returning one record per event."""
    return deduplicate(build_validated_records(raw_df))


def with_date(events: DataFrame) -> DataFrame:
    return events.withColumn("vaccination_date", day_of("vaccination_datetime"))


def with_date_and_type(events: DataFrame) -> DataFrame:
    return with_date(events).withColumn("vaccine_type", extract_vaccine_type())
