from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, pmod

from doseline.incremental.events import EventStore
from doseline.incremental.keyed import KeyedTable
from doseline.incremental.patients import PatientDimension
from doseline.incremental.summaries import DailySummary
from doseline.plans.marts import site_day_summary
from doseline.plans.refine import build_current_events
from doseline.scratch import shared_folder
from doseline.sources.dataset import read_raw
from doseline.sources.storage import Folder
from doseline.sources.versioned import VersionedTable
from tests.support import column, get_explain_plan, make_raw_df, collect_sorted_tuples


def dose(event_id: str, day: int, **overrides: object) -> dict:
    return {
        "unique_id": event_id,
        "date_and_time": f"202402{day:02d}T10000000",
        **overrides,
    }


def stop(*_):
    raise InterruptedError


@pytest.fixture
def summary(spark, tmp_path):
    return DailySummary(
        EventStore(spark, str(tmp_path / "events")),
        str(tmp_path / "summary"),
        site_day_summary,
    )


def test_out_of_order_merges_match_full_rebuild(
    spark, summary, awkward_data, as_if_large
):
    raw_df = read_raw(spark, str(awkward_data))
    for batch_id in (2, 0, 1):
        summary.events.merge(raw_df.filter(pmod("_load_seq", 3) == batch_id))
    summary.refresh()
    rebuilt_df = build_current_events(raw_df)
    assert collect_sorted_tuples(summary.events.read()) == collect_sorted_tuples(
        rebuilt_df.drop("validation_status", "_row_rank")
    )
    assert collect_sorted_tuples(summary.read()) == collect_sorted_tuples(
        site_day_summary(rebuilt_df)
    )


def test_rewrites_only_affected_partitions_and_drops_empty_ones(spark, summary):
    summary.apply(
        make_raw_df(spark, [dose("stays", 1, action_flag="update"), dose("moves", 2)])
    )
    unchanged_folder = summary.table.version().folders["2024-02-01"]

    batch_df = make_raw_df(
        spark, [dose("stays", 9), dose("moves", 3, action_flag="update")]
    )
    assert summary.apply(batch_df) == {"2024-02-02", "2024-02-03"}
    assert summary.apply(batch_df) == set()
    assert summary.table.version().folders["2024-02-01"] == unchanged_folder
    assert collect_sorted_tuples(summary.read(), "vaccination_date", "event_count") == [
        (date(2024, 2, 1), 1),
        (date(2024, 2, 3), 1),
    ]


def test_interrupted_merge_is_atomic_and_retryable(spark, summary, monkeypatch):
    summary.apply(make_raw_df(spark, [dose("a", 1)]))
    batch_df = make_raw_df(spark, [dose("b", 1)])
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Folder, "write_text", stop)
        summary.apply(batch_df)
    assert collect_sorted_tuples(summary.events.read(), "unique_id") == [("a",)]

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(summary, "refresh", stop)
        summary.apply(batch_df)
    summary.apply(batch_df)
    assert collect_sorted_tuples(summary.read(), "event_count") == [(2,)]


def test_small_batch_does_not_rewrite_base_files_until_compaction(
    spark, summary, tmp_path, monkeypatch
):
    event_store = summary.events
    base_dir = tmp_path / "events" / "settled"
    summary.apply(make_raw_df(spark, [dose(str(day), day) for day in range(1, 6)]))
    base_files = set(base_dir.rglob("*.parquet"))
    summary.apply(make_raw_df(spark, [dose("1", 8)]))
    assert summary.apply(make_raw_df(spark, [dose("1", 7), dose("2", 9)])) == {
        "2024-02-02",
        "2024-02-09",
    }
    assert set(base_dir.rglob("*.parquet")) == base_files

    def get_event_days() -> list[int]:
        return [
            timestamp.day
            for timestamp in column(
                event_store.read(), "vaccination_datetime", "unique_id"
            )
        ]

    assert get_event_days() == [8, 9, 3, 4, 5]
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Folder, "write_text", stop)
        event_store.fold()
    assert (
        get_event_days() == [8, 9, 3, 4, 5]
        and len(set(base_dir.rglob("*.parquet")) - base_files) == 1
    )
    event_store.fold()
    assert get_event_days() == [8, 9, 3, 4, 5] and summary.refresh() == set()


def test_read_and_lookup_do_not_shuffle_base_rows(spark, tmp_path, as_if_large):
    table = KeyedTable(spark, str(tmp_path), "id", order="value")
    table.create(spark.range(30_000).selectExpr("id", "0 AS value"), 30_000, note={})
    table.upsert(spark.range(29_990, 30_010).selectExpr("id", "1 AS value"), note={})
    for df in (table.read(), table.rows_for(spark.range(5))):
        plan_lines = get_explain_plan(df).splitlines()
        (scan_index,) = [
            i for i, line in enumerate(plan_lines) if "Bucketed: true" in line
        ]
        assert "Join" in next(
            line
            for line in reversed(plan_lines[:scan_index])
            if "Join" in line or "Exchange" in line
        )
    assert collect_sorted_tuples(table.read().groupBy("value").count()) == [
        (0, 29_990),
        (1, 20),
    ]


def test_repeated_merges_clean_up_stale_directories(spark, tmp_path):
    event_store = EventStore(spark, str(tmp_path))
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"))
    scratch_tables = set(scratch_dir.glob("rows-*"))
    for day in range(1, 11):
        event_store.merge(make_raw_df(spark, [dose("a", day)]))
    assert [
        timestamp.day
        for timestamp in column(event_store.read(), "vaccination_datetime")
    ] == [10]
    assert [len(list(folder.iterdir())) for folder in sorted(tmp_path.glob("*/*"))] == [
        8,
        8,
        2,
        2,
    ]
    assert set(scratch_dir.glob("rows-*")) == scratch_tables


def test_writer_removes_only_its_own_unreferenced_directories(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace_days(
        spark.range(9), lit(date(2024, 2, 2)), days=()
    )
    table = VersionedTable(spark, str(tmp_path), versions_kept=1)
    for day in (1, 2, 2, 2):
        table.replace_days(
            spark.range(1), lit(date(2024, 2, day)), days=[f"2024-02-0{day}"]
        )
    assert [
        int(folder.name[:10]) for folder in sorted((tmp_path / "data").iterdir())
    ] == [1, 2, 5]
    assert table.read().count() == 2


def test_store_accepts_initial_load_without_events(spark, summary):
    summary.apply(make_raw_df(spark, [dose("a", 1, action_flag="delete")]))
    assert summary.read().isEmpty()
    summary.apply(make_raw_df(spark, [dose("a", 1)]))
    assert collect_sorted_tuples(summary.read(), "event_count") == [(1,)]


def test_replace_days_rejects_rows_in_retained_partition(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    day_col = lit(date(2024, 2, 1))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace_days(spark.range(2), day_col, days=())
    with pytest.raises(ValueError, match="2024-02-01"):
        table.replace_days(spark.range(5), day_col, days=())
    assert table.read().count() == 2


def test_patient_upsert_preserves_surrogate_keys(spark, tmp_path):
    patient_dim = PatientDimension(spark, str(tmp_path))

    def upsert(**surnames: str) -> list[tuple]:
        records = [
            dose(key, 1, nhs_number=key * 10, person_surname=surname)
            for key, surname in surnames.items()
        ]
        patient_dim.upsert(build_current_events(make_raw_df(spark, records)))
        return collect_sorted_tuples(
            patient_dim.read(),
            "patient_id",
            "person_surname",
            "_is_current",
            "change_type",
        )

    upsert(B="Same", C="Before", D="Gone")
    assert upsert(A="New", B="Same", C="After") == [
        (1, "Same", True, "unchanged"),
        (2, "After", True, "updated"),
        (3, "Gone", False, "retired"),
        (4, "New", True, "inserted"),
    ]
    rows_after_reactivation = upsert(A="New", B="Same", C="After", D="Gone")
    assert rows_after_reactivation[2:] == [
        (3, "Gone", True, "updated"),
        (4, "New", True, "unchanged"),
    ]
