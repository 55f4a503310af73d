"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from doseline.query_index import named_queries

QUERIES = named_queries()

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan_of(spark, test_data, capsys, configure):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 10_000)

    def explain(query_name: str, mode: str = "simple") -> str:
        QUERIES[query_name](spark, str(test_data / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("validate_status", 1, 0),
        ("dq_event_fields", 1, 0),
        ("check_column_rules", 1, 0),
        ("dq_staged_scorecard", 1, 1),
        ("field_contract_profile", 1, 1),
        ("fact_events", 1, 1),
        ("fact_changes_since", 2, 2),
        ("summary_site_date", 1, 3),
    ],
)
def test_scan_and_shuffle_counts(plan_of, name, scans, shuffles):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_deduplication_applies_partial_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"Exchange hashpartitioning\(unique_id.*\n.*WindowGroupLimit.*Partial",
        plan_of("dedup_events"),
    )


def test_summary_prunes_unused_columns(plan_of):
    read_schema = re.search("ReadSchema: (.*)", plan_of("summary_site_date"))[1]
    assert (
        "site_code_type_uri" in read_schema
        and "batch_number" not in read_schema
        and "expiry_date" not in read_schema
    )


def test_load_time_filter_is_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: \[[^\]]*LessThan\(_loaded_at", plan_of("fact_changes_since")
    )


@pytest.mark.parametrize(
    "name", ["fact_events", "fact_changes_since", "feed_conform", "synth_events"]
)
def test_codegen_methods_are_within_jit_size_limit(plan_of, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
