"""End-to-end CLI tests: generate a feed, run the pipeline, then validate and query the lake."""

from doseline.cli import main
from tests.support import (
    make_feed_bytes,
    list_file_names,
    create_folder_with_files,
    collect_sorted_tuples,
)


def test_generated_feed_passes_all_checks(spark, test_data, tmp_path, capsys):
    inbox_args = ["--inbox", str(tmp_path / "inbox")]
    archive_args = ["--archive", str(tmp_path / "archive")]
    lake_args = ["--lake", str(tmp_path / "lake")]

    assert main(["generate", *inbox_args, "--records", "20"]) == 0
    assert len(list_file_names(tmp_path / "inbox")) == 5
    assert main(["peek", *inbox_args, *archive_args]) == 0
    assert main(["run", *lake_args, *inbox_args, *archive_args, "--strict"]) == 0
    assert "ingest: 100 records from 5 files" in capsys.readouterr().out
    assert main(["check", *lake_args]) == 0
    assert main(["check", *lake_args, "--site-uri", "urn:other"]) == 1

    query = "SELECT count(*) AS records FROM staging.stg_vaccinations"
    assert main(["sql", query, *lake_args, "--output", str(tmp_path / "answer")]) == 0
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        (100,)
    ]
    assert main(["page", "marts.dim_site", *lake_args, "--limit", "2"]) == 0
    assert main(["page", "no_such_table", *lake_args]) == 1
    assert (
        main(
            [
                "generate",
                *inbox_args,
                "--lists",
                str(test_data / "sf0.001"),
                "--type",
                "Unheard of",
            ]
        )
        == 1
    )


def test_stages_can_run_individually(spark, tmp_path, capsys):
    inbox_args = [
        "--inbox",
        create_folder_with_files(
            tmp_path / "inbox", {"a.csv": make_feed_bytes("e1", "e1", "e2")}
        ),
    ]
    archive_args = ["--archive", str(tmp_path / "archive")]
    lake_args = ["--lake", str(tmp_path / "lake"), "--prefix", "stepwise_"]
    for command in (
        ["land", *lake_args, *inbox_args, *archive_args],
        ["files", *inbox_args, *archive_args],
        ["ingest", *lake_args, *archive_args],
    ):
        assert main(command) == 0
        assert "a.csv" in capsys.readouterr().out
    assert main(["refresh", *lake_args]) == 0
    assert "|fct_vaccination_events|2|" in capsys.readouterr().out.replace(" ", "")


def test_drains_and_retracts_feed_generated_with_overrides(spark, tmp_path, capsys):
    inbox_args = ["--inbox", str(tmp_path / "inbox")]
    lake_args = ["--lake", str(tmp_path / "lake"), "--prefix", "drained_"]
    assert (
        main(
            [
                "generate",
                *inbox_args,
                "--records",
                "2",
                "--dose",
                "2",
                "--given-at",
                "2024-02-29T10:00",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "drain",
                *lake_args,
                *inbox_args,
                "--archive",
                str(tmp_path / "done"),
                "--failed",
                str(tmp_path / "bad"),
            ]
        )
        == 0
    )
    counts_df = (
        spark.table("drained_raw.raw_vaccinations")
        .groupBy("_loaded_at", "dose_sequence", "recorded_date")
        .count()
    )
    ((loaded_at, *actual),) = counts_df.collect()
    assert (
        actual == ["2", "20240229", 10]
        and capsys.readouterr().out.count("archived") == 5
    )
    assert main(["retract", *lake_args, "--loaded-at", loaded_at.isoformat()]) == 0
    assert spark.table("drained_raw.raw_vaccinations").isEmpty()


def test_lists_and_runs_builtin_queries(spark, awkward_data, capsys):
    assert main(["queries"]) == 0
    assert "check_digit_audit: How the patient numbers" in capsys.readouterr().out
    assert main(["query", "check_digit_audit", "--data", str(awkward_data)]) == 0
    assert "unusable_stem" in capsys.readouterr().out
