"""Reports on conformance to the feed specification, by field, sender, event and code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    equal_null,
    least,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    when,
)

from doseline.functions.code_lists import entry_for_dose
from doseline.functions.evaluation import typed_literal
from doseline.functions.file_names import sender_of
from doseline.functions.patients import check_digit_outcome
from doseline.functions.text import any_of, is_blank
from doseline.functions.times import month_of
from doseline.layout import ACTIONS, FIELD_NAMES, FIELDS, LOAD_ORDER, Field
from doseline.operators.rollups import IS_DATA, with_placeholder_row
from doseline.operators.skew import lookup_small
from doseline.plans.refine import (
    VALID,
    filter_change_records,
    validation_rules,
    with_date_and_type,
)


def profile_fields(raw: DataFrame) -> DataFrame:
    """Profile each of the 34 fields: null count, blank count, non-blank constraint violations and maximum length."""
    unpivoted = with_placeholder_row(raw).select(
        IS_DATA, posexplode(array(*FIELD_NAMES)).alias("place", "value")
    )
    position = col("place")
    value = col("value")
    blank = is_blank("value")
    constrained_fields = [
        (index, field)
        for index, field in enumerate(FIELDS)
        if field.allowed or field.length_range
    ]
    is_violation = any_of(
        (position == index) & ~_is_within_limits(field, value)
        for index, field in constrained_fields
    )
    profile = unpivoted.groupBy(position).agg(
        (position + 1).alias("field_no"),
        typed_literal(FIELD_NAMES, "array<string>")[position].alias("field_name"),
        typed_literal([field.presence for field in FIELDS], "array<string>")[
            position
        ].alias("field_class"),
        count_if(col(IS_DATA) & value.isNull()).alias("null_count"),
        count_if(blank).alias("blank_count"),
        count_if(is_violation & ~blank).alias("breach_count"),
        F.max(length(value)).alias("max_length"),
    )
    return profile.drop("place")


def _is_within_limits(field: Field, value: Column) -> Column:
    return (
        value.isin(*field.allowed)
        if field.allowed
        else length(value).between(*field.length_range)
    )


def check_digit_outcomes(df: DataFrame, column: str = "nhs_number") -> DataFrame:
    """Count rows and distinct NHS numbers by modulus-11 check outcome (pass or failure reason)."""
    number_counts = df.groupBy(column).count()
    return number_counts.groupBy(check_digit_outcome(col(column)).alias("outcome")).agg(
        F.sum("count").alias("row_count"), count(column).alias("distinct_numbers")
    )


def sender_report(validated: DataFrame) -> DataFrame:
    """Report the file count, record count, rejection rate and top rejection reason per sender and load month."""
    status = col("validation_status")
    reasons = sorted({reason for reason, _ in validation_rules()})
    per_file = validated.groupBy(
        "_source_file", month_of("_loaded_at").alias("load_month")
    ).agg(
        count("*").alias("records"),
        count_if(status != VALID).alias("rejects"),
        *[count_if(status == reason).alias(reason) for reason in reasons],
    )
    top_reason = least(
        *[
            struct((-F.sum(name)).alias("rank"), lit(name).alias("reason"))
            for name in reasons
        ]
    )
    return per_file.groupBy(sender_of().alias("sender"), "load_month").agg(
        count("*").alias("file_count"),
        F.sum("records").alias("record_count"),
        F.sum("rejects").alias("rejected_count"),
        (F.sum("rejects") / F.sum("records")).alias("rejected_share"),
        when(F.sum("rejects") > 0, top_reason["reason"]).alias("top_reason"),
    )


def find_change_sequence_anomalies(validated: DataFrame) -> DataFrame:
    """Return event ids with an anomalous change history: no new record, a change before the new record, a final
    delete that deduplication ignores, or multiple issuers. Identical rows count once.
    """
    changes = (
        filter_change_records(validated)
        .select("unique_id", "unique_id_uri", "action_flag", *LOAD_ORDER)
        .distinct()
    )
    issuer = when(~is_blank("unique_id_uri"), col("unique_id_uri"))
    histories = changes.groupBy("unique_id").agg(
        *[
            count_if(col("action_flag") == action).alias(f"{action}_count")
            for action in ACTIONS
        ],
        min_by("action_flag", struct(*LOAD_ORDER)).alias("first_action"),
        max_by("action_flag", struct(*LOAD_ORDER)).alias("last_action"),
        equal_null(F.min(issuer), F.max(issuer)).alias("one_issuer"),
    )
    has_new = col("new_count") > 0
    has_update = col("update_count") > 0
    flags = {
        "no_new_record": ~has_new,
        "change_before_new": has_new & (col("first_action") != "new"),
        "deleted_but_kept": (has_new | has_update) & (col("last_action") == "delete"),
        "several_issuers": ~col("one_issuer"),
    }
    return (
        histories.filter(any_of(flags.values()))
        .withColumns(flags)
        .drop("first_action", "last_action", "one_issuer")
    )


def code_conformance(events: DataFrame, vaccine_types: DataFrame) -> DataFrame:
    """Return the expected codes for each event's vaccine type and dose, and whether its actual codes match."""
    enriched = lookup_small(
        with_date_and_type(events),
        vaccine_types.withColumnRenamed("indication_code", "expected_indication_code"),
        ["vaccine_type"],
    )
    expected_procedure = entry_for_dose("procedure_list", col("dose_sequence"))
    match_conditions = {
        "procedure_ok": col("vaccination_procedure_code") == expected_procedure["code"],
        "indication_ok": col("indication_code") == col("expected_indication_code"),
        "product_ok": array_contains("product_list.code", col("vaccine_product_code")),
        "route_ok": array_contains("route_list.code", col("route_of_vaccination_code")),
    }
    return enriched.select(
        "unique_id",
        "vaccine_type",
        expected_procedure["code"].alias("expected_procedure_code"),
        expected_procedure["term"].alias("expected_procedure_term"),
        "expected_indication_code",
        *[
            condition.eqNullSafe(True).alias(name)
            for name, condition in match_conditions.items()
        ],
    )
