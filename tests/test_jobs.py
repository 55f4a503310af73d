import json
import re
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from doseline.deliveries import messages
from doseline.deliveries.file_log import FileLog
from doseline.deliveries.queries import message_outcomes
from doseline.jobs import retraction, upkeep
from doseline.jobs.flow import FlowFailed, run_flow
from doseline.jobs.landing import land_files
from doseline.lake.catalog import Lake
from doseline.lake.tables import RAW
from doseline.plans import models
from doseline.plans.refine import build_current_events
from doseline.session import create_small_dataframe
from doseline.sources import folders
from doseline.sources.feed_reader import FetchedFiles
from tests.awkward_data import log_line
from tests.support import (
    column,
    make_feed_bytes,
    list_file_names,
    create_folder_with_files,
    make_raw_df,
    collect_sorted_tuples,
)


def test_flow_runs_all_stages_and_logs_deliveries(lake, tmp_path):
    inbox = create_folder_with_files(
        tmp_path / "inbox",
        {"a.csv": make_feed_bytes("new"), "bad.csv": b"\xff", "a.ctl": b"control"},
    )
    archive = create_folder_with_files(
        tmp_path / "archive",
        {"a.csv": make_feed_bytes("replaced"), "b.csv": make_feed_bytes("kept")},
    )
    outcomes = run_flow(inbox, archive, lake)

    assert [(outcome.stage, outcome.succeeded) for outcome in outcomes] == [
        (stage, True) for stage in ("land", "bootstrap", "ingest", "build")
    ]
    assert outcomes[2].detail == "2 records from 3 files, 1 of them unreadable"
    assert list_file_names(inbox) == ["a.ctl"]
    assert column(lake[models.FACTS], "vaccination_event_id") == ["kept", "new"]
    log_df = FileLog.of(lake).lines()
    assert list(json.loads(log_df.first().log_line)) == [
        *(
            "timestamp",
            "event",
            "message_id",
            "filename",
            "size",
            "checksum",
            "received_at",
        )
    ]
    deliveries_df = messages.outcomes(messages.get_valid_log_entries(log_df)).filter(
        "started_at <= ended_at"
    )
    assert collect_sorted_tuples(deliveries_df, "filename", "outcome") == [
        ("a.csv", "archived"),
        ("bad.csv", "archived"),
    ]


def test_landing_leaves_failed_file_in_inbox_and_archives_others(spark, tmp_path):
    inbox = create_folder_with_files(
        tmp_path / "inbox", {"a.csv": b"", "stuck.csv": b""}
    )
    log = FileLog(spark, tmp_path / "log")
    (tmp_path / "archive" / "stuck.csv").mkdir(parents=True)
    assert column(
        land_files(spark, inbox, str(tmp_path / "archive"), log), "file_name"
    ) == ["a.csv"]
    assert (
        list_file_names(inbox)
        == column(log.entries().filter("event = 'error'"), "filename")
        == ["stuck.csv"]
    )


def test_strict_flow_fails_on_invalid_date_and_reports_location(lake, tmp_path):
    inbox = create_folder_with_files(
        tmp_path / "inbox", {"a.csv": make_feed_bytes("e1", expiry_date="")}
    )
    with pytest.raises(
        FlowFailed, match="expiry_date is '' on line 2 of a.csv"
    ) as exc_info:
        run_flow(inbox, str(tmp_path / "archive"), lake, strict=True)
    assert [outcome.succeeded for outcome in exc_info.value.outcomes] == [
        True,
        True,
        True,
        False,
    ]
    assert lake[models.STAGED].isEmpty()


def test_retraction_interrupted_after_clearing_partition_completes_on_retry(
    spark, lake, monkeypatch
):
    def clear_partition_and_fail(self, table_name, period, df):
        original_replace_period(self, table_name, period, df.limit(0))
        raise InterruptedError

    bad_load_time = datetime(2024, 3, 1, 12)
    original_replace_period = Lake.replace_period
    bad_records = [
        {"_loaded_at": bad_load_time, "site_code": "wrong", "unique_id": event_id}
        for event_id in ("e1", "e2")
    ]
    lake.append(
        RAW,
        make_raw_df(
            spark,
            [{}, *bad_records, {"unique_id": "e3", "_loaded_at": datetime(2024, 3, 2)}],
        ),
    )
    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Lake, "replace_period", clear_partition_and_fail)
        retraction.retract_load(lake, bad_load_time)
    lake.append(
        RAW,
        make_raw_df(
            spark, [{"unique_id": "e4", "_loaded_at": datetime(2024, 3, 1, 18)}]
        ),
    )

    assert [retraction.retract_load(lake, bad_load_time) for _ in range(2)] == [
        True,
        False,
    ]
    assert collect_sorted_tuples(
        lake[models.FACTS], "vaccination_event_id", "site_code"
    ) == [("e1", "S1"), ("e3", "S1"), ("e4", "S1")]
    assert lake[RAW].count() == 3 and column(
        retraction.retracted_rows(lake).read(), "unique_id"
    ) == ["e1", "e2"]


def test_trailing_text_invalidates_log_entry(spark):
    entry = log_line("m", "archive", "2024-03-01T10:00:00")
    lines = [
        (entry + suffix,)
        for suffix in (" ", "] junk {}", ", {}", ', {"event": "x"}] {}', " {}")
    ]
    parsed_df = messages.parse_log(
        create_small_dataframe(spark, lines, "log_line string")
    )
    assert [row.is_entry for row in parsed_df.collect()] == [True] + [False] * 4


def test_every_log_line_is_parsed_or_quarantined(spark, awkward_data):
    quarantine_path = (
        message_outcomes(spark, str(awkward_data))
        .schema["message_id"]
        .metadata["quarantine"]
    )
    log_df = spark.read.parquet(str(awkward_data / "mailbox_log.parquet"))
    quarantined_df = spark.read.parquet(quarantine_path)
    assert (
        0
        < quarantined_df.count()
        == log_df.count() - messages.get_valid_log_entries(log_df).count()
    )
    assert (
        quarantined_df.exceptAll(log_df).isEmpty()
        and messages.get_valid_log_entries(quarantined_df).isEmpty()
    )


def test_quarantine_preserves_raw_values_and_overwrites_on_rerun(spark, tmp_path):
    upkeep.quarantine(make_raw_df(spark, [{}, {}, {"site_code": ""}]), str(tmp_path))
    records = [
        {"action_flag": "NEW"},
        {"nhs_number": None},
        {"nhs_number": "", "dose_sequence": "two"},
    ]
    accepted_df, rejected_df = upkeep.quarantine(
        make_raw_df(spark, records), str(tmp_path)
    )
    assert collect_sorted_tuples(accepted_df, "action_flag") == [("NEW",)]
    assert collect_sorted_tuples(rejected_df, "failed_rules", "dose_sequence") == [
        ("1", "1"),
        ("1,2,14", "two"),
    ]


def test_compaction_preserves_current_events(spark, tmp_path):
    raw_df = make_raw_df(
        spark,
        [
            {},
            {"_load_seq": 2},
            {"_load_seq": 2, "_loaded_at": datetime(2024, 6, 1)},
            {},
        ],
    )
    output_path = str(tmp_path / "compacted")
    compacted_df = upkeep.compact(raw_df, output_path)
    assert collect_sorted_tuples(
        upkeep.deduplicate_raw_records(compacted_df), "_load_seq", "copies"
    ) == [(2, 3), (5, 1)]
    assert collect_sorted_tuples(
        build_current_events(compacted_df)
    ) == collect_sorted_tuples(build_current_events(raw_df))
    with pytest.raises(AnalysisException, match="already exists"):
        upkeep.compact(compacted_df, output_path)
