"""Patient dimension with surrogate keys that are stable across builds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnotnull,
    isnull,
    lit,
    struct,
)

from doseline.functions.text import first_matching_label
from doseline.layout import PERSON_COLUMNS
from doseline.operators.numbering import with_global_row_number
from doseline.plans.marts import latest_demographics
from doseline.scratch import checkpoint
from doseline.sources.versioned import VersionedTable


class PatientDimension:
    """Patient dimension stored at ``location``. Unlike a full rebuild, which renumbers all patients, it never reuses
    or removes a surrogate key, so downstream systems can safely reference the keys."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = VersionedTable(spark, location)

    def read(self) -> DataFrame:
        """Read the dimension. ``change_type`` records how the latest upsert affected each patient."""
        return self.table.read()

    def upsert(self, events: DataFrame) -> None:
        """Update the dimension from the full set of deduplicated ``events``.

        New patients get sequential keys after the current maximum. Patients whose events have all been reassigned to
        someone else are soft-deleted (marked ``retired``).
        """
        incoming = latest_demographics(events)
        if not self.table.exists():
            self.table.replace(_build_inserts(incoming, last_key=0))
            return

        existing = self.read()
        person = struct(*PERSON_COLUMNS)
        before = existing.select(
            "nhs_number", "patient_id", "_is_current", person.alias("before")
        )
        joined = checkpoint(
            before.join(
                incoming.select("nhs_number", person.alias("after")),
                "nhs_number",
                "full",
            )
        )
        change_conditions = [
            ("retired", isnull("after")),
            ("unchanged", col("_is_current") & equal_null("before", "after")),
        ]
        known_patients = joined.filter(isnotnull("patient_id")).withColumn(
            "person", coalesce("after", "before")
        )
        merged = known_patients.select(
            "patient_id",
            "nhs_number",
            "person.*",
            isnotnull("after").alias("_is_current"),
            first_matching_label(change_conditions, "updated").alias("change_type"),
        )
        new_patients = joined.filter(isnull("patient_id")).select(
            "nhs_number", "after.*"
        )
        last_key = existing.agg(F.max("patient_id")).first()[0] or 0
        self.table.replace(merged.unionByName(_build_inserts(new_patients, last_key)))


def _build_inserts(patients: DataFrame, last_key: int) -> DataFrame:
    numbered = with_global_row_number(
        patients, ["nhs_number"], "patient_id", start=last_key + 1
    )
    return numbered.withColumns(
        {"_is_current": lit(True), "change_type": lit("inserted")}
    )
