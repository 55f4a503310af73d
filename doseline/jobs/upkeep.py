"""Raw table maintenance: quarantine invalid records and remove duplicates left by repeated loads."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from doseline.functions.text import concat_matching_labels
from doseline.layout import FIELD_NAMES, LINEAGE
from doseline.plans import refine
from doseline.scratch import store
from doseline.session import run_concurrently
from doseline.sources.versioned import VersionedTable


class Quarantine(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def validate_raw_records(raw_df: DataFrame) -> DataFrame:
    """Add ``validation_status`` and ``failed_rules`` (all failed rule numbers), leaving the raw values unchanged."""
    original_columns = {
        field.name: f"received_{field.name}" for field in refine.RETYPED_FIELDS
    }
    staged_df = refine.stage(raw_df).withColumns(
        {
            original_columns[field.name]: col(field.staged_name)
            for field in refine.RETYPED_FIELDS
        }
    )
    rules = enumerate(refine.validation_rules(), start=1)
    validated_df = refine.validate(refine.parse(staged_df)).withColumn(
        "failed_rules",
        concat_matching_labels(
            (str(number), is_violated) for number, (_, is_violated) in rules
        ),
    )
    original_exprs = [
        f"{original_columns.get(name, name)} AS {name}" for name in FIELD_NAMES
    ]
    return validated_df.selectExpr(
        *LINEAGE, *original_exprs, "validation_status", "failed_rules"
    )


def quarantine(raw_df: DataFrame, location: str) -> Quarantine:
    """Write accepted and rejected records to separate tables under ``location``, overwriting any previous run.

    Both tables preserve the original text so that senders can recognise and correct their records.
    """
    validated_df = validate_raw_records(raw_df)
    is_valid = col("validation_status") == refine.VALID
    accepted_df = validated_df.filter(is_valid).select(*LINEAGE, *FIELD_NAMES)
    tables = {"accepted": accepted_df, "rejected": validated_df.filter(~is_valid)}

    def overwrite_table(name: str) -> DataFrame:
        table = VersionedTable(raw_df.sparkSession, f"{location}/{name}")
        table.replace(tables[name])
        return table.read()

    return Quarantine(*run_concurrently(raw_df.sparkSession, overwrite_table, tables))


def deduplicate_raw_records(raw_df: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring load time, keeping the latest ``_loaded_at`` and the row count in ``copies``.

    Downstream deduplication can only select the latest copy, so the marts are unaffected. Counts from a previous
    compaction are summed.
    """
    copy_count = F.sum("copies") if "copies" in raw_df.columns else count("*")
    deduplicated_df = raw_df.groupBy("_source_file", "_load_seq", *FIELD_NAMES).agg(
        F.max("_loaded_at").alias("_loaded_at"), copy_count.alias("copies")
    )
    return deduplicated_df.selectExpr(*LINEAGE, *FIELD_NAMES, "copies")


def compact(raw_df: DataFrame, location: str) -> DataFrame:
    """Write the deduplicated raw table to a new ``location``, which a lake can use as its ``raw_location``.

    Fails if the location already exists, so the original table always stays readable.
    """
    return store(deduplicate_raw_records(raw_df), location)
