"""Run all declared data quality checks on a built lake and combine the results into one report."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, isnull

from doseline.lake.catalog import Lake
from doseline.layout import ORGANIZATION_CODE_URI
from doseline.plans.models import DEDUPLICATED, FACTS, PARSED, STAGED
from doseline.quality import constraints, field_rules, scorecards
from doseline.session import run_concurrently, create_small_dataframe

REPORT_SCHEMA = "table_name string, check_name string, column_name string, failures bigint, passed boolean"

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality check on a table. Its failure count is either the aggregate ``measure``, which shares a scan
    with the table's other measures, or the number of rows returned by ``offenders``."""

    table: str
    name: str
    column: str = ""
    measure: Column | None = None
    offenders: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class SuiteResult:
    report: DataFrame
    passed: bool


def declared_checks(
    tables: Mapping[str, DataFrame], site_uri: str = ORGANIZATION_CODE_URI
) -> list[Check]:
    """Return the 71 checks: 52 column constraints, 13 field rules, and 6 record-level and table-level checks."""
    rules = (
        *field_rules.PATIENT_RULES,
        *field_rules.DATE_RULES,
        *field_rules.event_rules(site_uri),
    )
    find_duplicate_ids = partial(
        constraints.duplicate_keys, keys=field_rules.ISSUED_ID_COLUMNS
    )

    def build_dedup_scorecard(deduplicated: DataFrame) -> DataFrame:
        return scorecards.deduplication_scorecard(deduplicated, tables[FACTS])

    return [
        *_constraint_checks(),
        *[
            Check(STAGED, "field_rule", rule.column, count_if(rule.is_broken()))
            for rule in rules
        ],
        Check(
            STAGED,
            "dq_blank_mandatory",
            measure=count_if(field_rules.has_blank_mandatory()),
        ),
        Check(
            STAGED,
            "dq_spec_compliance",
            measure=count_if(field_rules.has_unknown_action()),
        ),
        Check(STAGED, "dq_composite_key", offenders=find_duplicate_ids),
        Check(
            STAGED,
            "dq_staged_scorecard",
            measure=_count_violated_rules(scorecards.staged_rules()),
        ),
        Check(
            PARSED,
            "dq_parsed_scorecard",
            measure=_count_violated_rules(scorecards.parsed_rules()),
        ),
        Check(DEDUPLICATED, "dq_dedup_scorecard", offenders=build_dedup_scorecard),
    ]


def run_suite(lake: Lake, checks: Sequence[Check] | None = None) -> SuiteResult:
    """Run the checks, by default the declared ones, on the lake's stored tables.

    A check that cannot run is logged and reported as failed, with null ``failures``. The remaining checks still run.
    """
    checks = declared_checks(lake) if checks is None else checks
    aggregate_checks_by_table: dict[str, list[Check]] = {}
    for check in checks:
        if check.measure is not None:
            aggregate_checks_by_table.setdefault(check.table, []).append(check)
    groups = [
        *aggregate_checks_by_table.values(),
        *[[check] for check in checks if check.measure is None],
    ]

    failures = {}
    for counts in run_concurrently(lake.spark, partial(_count_failures, lake), groups):
        failures |= counts
    rows = [
        (check.table, check.name, check.column, failures[check], failures[check] == 0)
        for check in checks
    ]
    return SuiteResult(
        create_small_dataframe(lake.spark, rows, REPORT_SCHEMA),
        all(count == 0 for count in failures.values()),
    )


def _constraint_checks() -> list[Check]:
    not_null = [
        Check(table, "not_null", column, count_if(isnull(column)))
        for table, columns in constraints.NOT_NULL.items()
        for column in columns
    ]
    unique = [
        Check(
            table,
            "unique",
            column,
            offenders=partial(constraints.duplicate_keys, keys=[column]),
        )
        for table, column in constraints.UNIQUE
    ]
    accepted_values = [
        Check(
            table,
            "accepted_values",
            column,
            offenders=partial(
                constraints.unexpected_values, column=column, allowed=allowed
            ),
        )
        for (table, column), allowed in constraints.ACCEPTED_VALUES.items()
    ]
    return not_null + unique + accepted_values


def _count_violated_rules(rules: Mapping[str, Column]) -> Column:
    """Count the rules with at least one violation, which equals the row count of their scorecard."""
    return sum(
        (count_if(is_violation) > 0).cast("bigint") for is_violation in rules.values()
    )


def _count_failures(
    tables: Mapping[str, DataFrame], group: Sequence[Check]
) -> dict[Check, int | None]:
    first_check = group[0]
    try:
        if first_check.measure is None:
            return {
                first_check: first_check.offenders(tables[first_check.table]).count()
            }
        return dict(
            zip(
                group,
                tables[first_check.table]
                .agg(*[check.measure for check in group])
                .first(),
            )
        )
    except (KeyError, PySparkException, Py4JJavaError) as error:
        if len(group) > 1:
            return {check: _count_failures(tables, [check])[check] for check in group}
        _log.warning(
            "Cannot run %s on %s %s: %s",
            first_check.name,
            first_check.table,
            first_check.column,
            error,
        )
        return {first_check: None}
