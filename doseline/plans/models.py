"""Names and builders for the nine model tables derived from the raw table."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame

from doseline.plans import marts, refine
from doseline.scratch import materialize_in_small_splits
from doseline.session import shuffles_sized_for, run_concurrently

STAGED = "stg_vaccinations"
PARSED = "int_vaccinations_parsed"
VALIDATED = "int_vaccinations_validated"
DEDUPLICATED = "int_vaccinations_deduplicated"
FACTS = "fct_vaccination_events"
PATIENTS = "dim_patient"
SITES = "dim_site"
VACCINES = "dim_vaccine"
SUMMARY = "mart_vaccination_summary"

# Each mart builder takes the deduplicated events and the build time.
MART_BUILDERS: dict[str, Callable[[DataFrame, datetime], DataFrame]] = {
    FACTS: marts.event_facts,
    PATIENTS: marts.patient_dimension,
    SITES: marts.site_dimension,
    VACCINES: marts.vaccine_dimension,
    SUMMARY: marts.summary_mart,
}
MODEL_NAMES = (STAGED, PARSED, VALIDATED, DEDUPLICATED, *MART_BUILDERS)


def build_refinement_layers(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Build the four staging and intermediate tables between the raw table and the marts."""
    staged_df = refine.stage(raw_df)
    parsed_df = refine.parse(staged_df)
    validated_df = refine.validate(parsed_df)
    return {
        STAGED: staged_df,
        PARSED: parsed_df,
        VALIDATED: validated_df,
        DEDUPLICATED: refine.deduplicate(validated_df),
    }


def build_marts(
    events: DataFrame, names: list[str], built_at: datetime
) -> dict[str, DataFrame]:
    """Build the named marts concurrently. ``events`` is read once per mart."""
    mart_dfs = run_concurrently(
        events.sparkSession, lambda name: MART_BUILDERS[name](events, built_at), names
    )
    return dict(zip(names, mart_dfs))


def build_models(
    raw_df: DataFrame, built_at: datetime, names: Collection[str] = MODEL_NAMES
) -> dict[str, DataFrame]:
    """Build the named models without writing to a data lake, to inspect a raw table before it is published."""
    layers, mart_names = build_refinement_layers(raw_df), [
        name for name in MART_BUILDERS if name in names
    ]
    with shuffles_sized_for(raw_df):
        events = materialize_in_small_splits(layers[DEDUPLICATED])
        layers |= {DEDUPLICATED: events} | build_marts(events, mart_names, built_at)
    return {name: layers[name] for name in names}
