"""Test streaming queries across stops, restarts and crashes. The unreadable files are synthetic."""

import os
from datetime import date
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from doseline.deliveries.file_log import FileLog
from doseline.incremental.events import EventStore
from doseline.lake.tables import RAW
from doseline.sources.dataset import stream_table
from doseline.sources.feed_reader import FetchedFiles
from doseline.sources.folders import list_feed_files, try_to_move
from doseline.streaming import inbox as inbox_module
from doseline.streaming.inbox import InboxLoader
from doseline.streaming.marts import LiveSiteCounts, merge_arriving_files
from doseline.streaming.monitors import QualityMonitor, StallMonitor
from tests.awkward_data import log_line
from tests.support import (
    column,
    make_feed_bytes,
    list_file_names,
    create_folder_with_files,
    make_raw_arrow_table,
    collect_sorted_tuples,
    wait_until,
)


def append_raw(data_dir: Path, records: list[dict]) -> None:
    table_dir = data_dir / f"{RAW}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_raw_arrow_table(records),
        table_dir / f"part-{len(list_file_names(table_dir))}.parquet",
    )


def test_watch_loads_each_file_exactly_once_across_restart(lake, tmp_path):
    inbox = tmp_path / "inbox"
    query = InboxLoader(lake, str(inbox)).watch(poll_seconds=0.2)
    try:
        create_folder_with_files(inbox, {"first[1].csv": make_feed_bytes("a", "a")})
        wait_until(lambda: not list_file_names(inbox))
    finally:
        query.stop()

    create_folder_with_files(inbox, {"old.csv": make_feed_bytes("b"), "empty.csv": b""})
    os.utime(inbox / "old.csv", (0, 0))
    loader = InboxLoader(lake, str(inbox))
    loader.watch(poll_seconds=None)
    assert column(lake[RAW], "unique_id") == ["a", "a", "b"]
    assert column(loader.outcomes(), "status", "file_name") == [
        "empty",
        "loaded",
        "loaded",
    ]


@pytest.mark.parametrize("was_committed", [True, False])
def test_interrupted_load_recovers_without_duplicates(
    lake, tmp_path, monkeypatch, was_committed
):
    def simulate_crash(*_):
        raise InterruptedError

    loader = InboxLoader(
        lake,
        create_folder_with_files(
            tmp_path / "inbox", {"a.csv": make_feed_bytes("a", "b"), "bad.csv": b"\xff"}
        ),
    )
    original_records = FetchedFiles.records
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(
            FetchedFiles,
            "records",
            lambda *args: original_records(*args).filter("unique_id = 'a'"),
        )
        patched.setattr(inbox_module, "record_audit", simulate_crash)
        loader.watch(poll_seconds=None)
    if not was_committed:
        # Move the output to where a finished task leaves it if the application is killed before the job commits.
        table_dir = tmp_path / "lake" / "raw" / RAW
        pending_dir = table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
        pending_dir.mkdir(parents=True)
        for part_file in list(table_dir.glob("*/*.parquet")):
            os.renames(part_file, pending_dir / part_file.relative_to(table_dir))
            part_file.parent.mkdir(exist_ok=True)
    assert column(lake[RAW], "unique_id") == (["a"] if was_committed else [])

    loader.watch(poll_seconds=None)
    assert column(lake[RAW], "unique_id") == ["a", "b"]
    assert collect_sorted_tuples(
        loader.outcomes().selectExpr("file_name", "error_message IS NULL AS is_fine")
    ) == [
        ("a.csv", True),
        ("bad.csv", False),
    ]
    assert collect_sorted_tuples(
        loader.log.entries().selectExpr("filename", "event", "error IS NULL AS is_fine")
    ) == [
        ("a.csv", "archive", True),
        ("a.csv", "move_to_processing", True),
        ("bad.csv", "error", False),
        ("bad.csv", "move_to_processing", True),
    ]


def test_drain_loads_new_delivery_with_reused_file_name(lake, tmp_path):
    inbox, archive, failed = (
        tmp_path / name for name in ("inbox", "archive", "failed")
    )
    create_folder_with_files(
        inbox, {"a.csv": make_feed_bytes("a"), "bad.csv": b"\xff", "a.ctl": b""}
    )
    loader = InboxLoader(lake, str(inbox), str(archive), str(failed))
    loader.drain()
    create_folder_with_files(inbox, {"a.csv": make_feed_bytes("sent again")})
    loader.drain()
    assert (
        list_file_names(inbox),
        list_file_names(archive),
        list_file_names(failed),
    ) == (["a.ctl"], ["a.csv"], ["bad.csv"])
    assert column(lake[RAW], "unique_id", "_loaded_at") == ["a", "sent again"]
    assert loader.log.entries().filter("event = 'archive'").count() == 2


def deliver_files_sequentially(start_query, inbox: Path, is_polling: bool) -> None:
    """Deliver files one at a time, restarting the query halfway through.

    Spark's file source treats these files as hidden. The last one duplicates the previous one, including its mtime.
    """
    deliveries = [
        ("_a.csv", "first"),
        (".b.csv", "second"),
        ("_a.csv", "third"),
        ("_a.csv", "third"),
    ]
    for run_deliveries in (deliveries[:2], deliveries[2:]):
        query = start_query(0.2) if is_polling else None
        try:
            for name, event_id in run_deliveries:
                temp_file = (
                    Path(
                        create_folder_with_files(
                            inbox, {"draft": make_feed_bytes(event_id)}
                        )
                    )
                    / "draft"
                )
                os.utime(temp_file, (len(event_id), len(event_id)))
                temp_file.rename(inbox / name)
                if not query:
                    start_query(None)
                wait_until(lambda: not list_file_names(inbox))
                batch_count = query and len(query.recentProgress)
                wait_until(lambda: not query or len(query.recentProgress) > batch_count)
        finally:
            if query:
                query.stop()


@pytest.mark.parametrize("is_polling", [True, False])
def test_single_file_deliveries_are_loaded_and_archived(lake, tmp_path, is_polling):
    inbox = tmp_path / "inbox"
    deliver_files_sequentially(
        lambda poll_seconds: InboxLoader(lake, str(inbox)).watch(poll_seconds),
        inbox,
        is_polling,
    )
    assert column(lake[RAW], "unique_id", "_loaded_at") == [
        "first",
        "second",
        "third",
        "third",
    ]
    deliveries_df = (
        InboxLoader(lake, str(inbox))
        .deliveries()
        .withColumn("kept", expr("checksum = archive_checksum"))
    )
    assert collect_sorted_tuples(
        deliveries_df, "file_name", "delivery_no", "record_count", "kept"
    ) == [
        (".b.csv", 1, 1, True),
        ("_a.csv", 1, 1, False),
        ("_a.csv", 2, 1, True),
        ("_a.csv", 3, 1, True),
    ]


@pytest.mark.parametrize("is_polling", [True, False])
def test_single_file_deliveries_are_merged(spark, tmp_path, is_polling):
    store = EventStore(spark, str(tmp_path / "events"))
    inbox = tmp_path / "inbox"
    deliver_files_sequentially(
        partial(merge_arriving_files, store, str(inbox), str(tmp_path / "archive")),
        inbox,
        is_polling,
    )
    assert column(store.read(), "unique_id") == ["first", "second", "third"]


def test_next_drain_retries_missing_files_and_failed_moves(spark, lake, tmp_path):
    files = {f"{name}.csv": make_feed_bytes(name) for name in ("fine", "gone", "stuck")}
    loader = InboxLoader(
        lake,
        create_folder_with_files(tmp_path / "inbox", files),
        str(tmp_path / "archive"),
    )
    listing = list_feed_files(spark, loader.inbox)
    (tmp_path / "inbox" / "gone.csv").rename(tmp_path / "gone.csv")
    (tmp_path / "archive" / "stuck.csv").mkdir()
    first_run = loader.take(listing)
    assert collect_sorted_tuples(loader.outcomes(), "file_name", "status")[1] == (
        "gone.csv",
        "error",
    )

    (tmp_path / "gone.csv").rename(tmp_path / "inbox" / "gone.csv")
    (tmp_path / "archive" / "stuck.csv").rmdir()
    assert collect_sorted_tuples(
        loader.report([first_run, loader.drain()]),
        "run_no",
        "file_name",
        "outcome",
        "stored_records",
    ) == [
        (1, "fine.csv", "archived", 1),
        (1, "gone.csv", "error", 1),
        (1, "stuck.csv", "error", 1),
        (2, "gone.csv", "archived", 1),
        (2, "stuck.csv", "archived", 1),
    ]
    assert column(loader.outcomes(), "status") == ["loaded"] * 3
    terminal_events_df = loader.log.entries().filter("event != 'move_to_processing'")
    assert column(terminal_events_df, "event") == ["archive"] * 3 + ["error"] * 2


def test_next_drain_backfills_move_log_entry_after_crash(lake, tmp_path, monkeypatch):
    def move_then_crash(*args):
        try_to_move(*args)
        raise InterruptedError

    loader = InboxLoader(
        lake,
        create_folder_with_files(tmp_path / "inbox", {"a.csv": make_feed_bytes("a")}),
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(inbox_module, "try_to_move", move_then_crash)
        loader.drain()
    assert loader.drain().isEmpty()
    assert column(loader.log.entries(), "event") == ["archive", "move_to_processing"]


def test_later_file_replaces_event_only_with_higher_precedence(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "events"))
    for name, content in {
        "1.csv": make_feed_bytes("a", action_flag="update"),
        "2.csv": make_feed_bytes("a", "b"),
    }.items():
        inbox = create_folder_with_files(tmp_path / "inbox", {name: content})
        merge_arriving_files(store, inbox, str(tmp_path / "archive"), poll_seconds=None)
    assert collect_sorted_tuples(store.read(), "unique_id", "_source_file") == [
        ("a", "1.csv"),
        ("b", "2.csv"),
    ]


def test_live_counts_reflect_correction_after_restart(spark, tmp_path):
    for records in (
        [{}, {"unique_id": "e2", "site_code": "S2"}],
        [{}, {"action_flag": "update", "site_code": "S2"}],
    ):
        append_raw(tmp_path, records)
        counts = LiveSiteCounts(spark, str(tmp_path / "counts"))
        counts.follow(stream_table(spark, str(tmp_path), RAW), poll_seconds=None)
    assert collect_sorted_tuples(counts.read()) == [("S2", date(2024, 2, 10), 2, 1)]


def test_alerts_only_when_reject_rate_exceeds_ten_percent(spark, tmp_path):
    reports = []
    for records in ([{}] * 18 + [{"site_code": ""}] * 2, [{"person_dob": "?"}]):
        append_raw(tmp_path, records)
        monitor = QualityMonitor(spark, str(tmp_path / "monitor"))
        monitor.follow(stream_table(spark, str(tmp_path), RAW), poll_seconds=None)
        reports += collect_sorted_tuples(
            monitor.read(), "record_count", "missing_count", "invalid_count", "is_alert"
        )
    assert reports == [(20, 2, 0, False), (21, 2, 1, True)]


def test_stall_monitor_tracks_unfinished_messages_across_restarts(spark, tmp_path):
    log = FileLog(spark, str(tmp_path / "log"))

    def log_and_collect_stalls(*entries: tuple[str, str, str]) -> list[tuple]:
        lines = [
            log_line(message_id, event, f"2024-03-01T{time}:00")
            for message_id, event, time in entries
        ]
        create_folder_with_files(
            tmp_path / "log", {f"{entries[0][2][-2:]}.json": "\n".join(lines).encode()}
        )
        monitor = StallMonitor(spark, str(tmp_path / "monitor"))
        monitor.follow(log.follow(), poll_seconds=None)
        return collect_sorted_tuples(monitor.read(), "message_id", "stall")

    start_event = "move_to_processing"
    assert (
        log_and_collect_stalls(("a", start_event, "10:00"), ("b", start_event, "10:00"))
        == []
    )
    assert log_and_collect_stalls(("c", "archive", "10:30")) == [
        ("a", "unfinished"),
        ("b", "unfinished"),
    ]
    assert log_and_collect_stalls(
        ("a", "archive", "10:05"), ("c", start_event, "10:01")
    ) == [("b", "unfinished"), ("c", "slow")]
    assert "state" not in list_file_names(tmp_path / "monitor" / "checkpoint")
