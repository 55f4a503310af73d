"""Queries that run the data quality checks and reports on the raw table of a dataset."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from doseline.functions.times import utc_now
from doseline.lake.catalog import Lake
from doseline.plans.models import MODEL_NAMES, build_models
from doseline.plans.queries import (
    dedup_events,
    parse_types,
    stage_rename,
    validate_status,
)
from doseline.quality import constraints, field_rules, formats, reports, scorecards
from doseline.quality.suite import run_suite
from doseline.scratch import materialize
from doseline.session import shuffles_sized_for
from doseline.sources.dataset import raw_location, read_raw, read_table


def _report_on_models(
    raw: DataFrame,
    report_fn: Callable[[Mapping[str, DataFrame]], DataFrame],
    names: Collection[str] = MODEL_NAMES,
) -> DataFrame:
    """Run a report on the models. It re-aggregates the events, so it is materialized while shuffle sizing applies."""
    with shuffles_sized_for(raw):
        return materialize(report_fn(build_models(raw, utc_now(), names)))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in model columns with a not-null constraint."""
    return _report_on_models(read_raw(spark, data_dir), constraints.not_null_report)


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values in model columns with a unique constraint."""
    return _report_on_models(read_raw(spark, data_dir), constraints.unique_report)


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unexpected values in model columns with an accepted-values constraint."""
    constrained_tables = {table for table, _ in constraints.ACCEPTED_VALUES}
    return _report_on_models(
        read_raw(spark, data_dir),
        constraints.accepted_values_report,
        constrained_tables,
    )


def dq_patient_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NHS numbers, gender codes and postcodes that violate the feed format."""
    return field_rules.rule_violations(
        stage_rename(spark, data_dir), field_rules.PATIENT_RULES
    )


def dq_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates and event timestamps that violate the feed format."""
    return field_rules.rule_violations(
        stage_rename(spark, data_dir), field_rules.DATE_RULES
    )


def dq_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actions, source flags, dose values, procedure codes and site URIs that violate the feed format."""
    return field_rules.rule_violations(
        stage_rename(spark, data_dir), field_rules.event_rules()
    )


def dq_blank_mandatory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mandatory fields of staged records in which at least one is blank."""
    failing_rows = stage_rename(spark, data_dir).filter(
        field_rules.has_blank_mandatory()
    )
    return failing_rows.select("_source_file", *field_rules.NON_BLANK_COLUMNS)


def dq_spec_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged records with an action flag that the feed does not allow."""
    return stage_rename(spark, data_dir).filter(field_rules.has_unknown_action())


def dq_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate (event id, issuer) composite keys."""
    duplicates = constraints.duplicate_keys(
        stage_rename(spark, data_dir), field_rules.ISSUED_ID_COLUMNS
    )
    return duplicates.withColumnRenamed("row_count", "record_count")


def dq_staged_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged records that violate each of five format rules."""
    return scorecards.build_scorecard(
        stage_rename(spark, data_dir), scorecards.staged_rules()
    )


def dq_parsed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the parsed records that violate each of five quality rules."""
    return scorecards.build_scorecard(
        parse_types(spark, data_dir), scorecards.parsed_rules(), "validation_rule"
    )


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that fail a reusable format check, once per check and column."""
    return formats.format_violations(
        read_raw(spark, data_dir), formats.RAW_COLUMN_FORMATS
    )


def check_no_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that contain the feed delimiter inside a value."""
    return formats.rows_with_delimiter(read_raw(spark, data_dir))


def check_mandatory_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that are missing a mandatory field."""
    return formats.count_incomplete(read_raw(spark, data_dir), formats.RAW_MANDATORY)


def check_digit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the patient numbers of the feed fare under the modulus-11 check."""
    return reports.check_digit_outcomes(read_raw(spark, data_dir))


def field_contract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 34 fields against the feed specification."""
    return reports.profile_fields(read_raw(spark, data_dir))


def sender_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's monthly volume, rejection rate and most common rejection reason."""
    return reports.sender_report(validate_status(spark, data_dir))


def change_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event ids with an inconsistent sequence of new, update and delete records."""
    return reports.find_change_sequence_anomalies(validate_status(spark, data_dir))


def code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected codes for each event and whether its actual codes match."""
    return reports.code_conformance(
        dedup_events(spark, data_dir), read_table(spark, data_dir, "vaccine_types")
    )
