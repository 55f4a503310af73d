"""Tests for reading and writing feed files. The corrupt files are synthetic."""

import hashlib
import random
import tracemalloc
from datetime import datetime

import pytest
from pyspark.sql.functions import col, spark_partition_id

from doseline.deliveries import inspection
from doseline.layout import FIELD_NAMES
from doseline.session import create_small_dataframe
from doseline.sources import feed_reader, feed_writer
from doseline.sources.bundles import restore_folder
from doseline.sources.folders import (
    MAX_BLOCK_BYTES_SETTING,
    list_feed_files,
    list_files,
    move_files,
    with_checksum,
)
from doseline.sources.storage import Folder
from tests.support import (
    make_feed_bytes,
    list_file_names,
    create_folder_with_files,
    get_explain_plan,
    make_raw_df,
    collect_sorted_tuples,
)

HEADER = make_feed_bytes()


def test_parses_quoted_substrings_as_field_values(spark, tmp_path):
    content = b'\xef\xbb\xbf \t\r\n"A"|"B"\n"a|b"," c "\r\r1|"x"\r\n"q\\"\\\\\\n"|"cut \\" off\nEND'
    lines_df = feed_reader.read_lines(
        list_feed_files(spark, create_folder_with_files(tmp_path, {"f.csv": content}))
    )
    assert collect_sorted_tuples(lines_df, "line_no", "header", "field_values") == [
        (3, ["A", "B"], ["a|b", " c "]),
        (5, ["A", "B"], ["x"]),
        (6, ["A", "B"], ['q"\\\\n']),
        (7, ["A", "B"], []),
    ]


def test_duplicate_headers_resolve_to_last_column_present_in_line(spark, tmp_path):
    content = b'"UNIQUE_ID"|"NHS_NUMBER"|"site_code"|"UNIQUE_ID"\n"first"|"1"|"s"|"last"|"surplus"\n"first"|"2"\n'
    files_df = list_feed_files(
        spark, create_folder_with_files(tmp_path, {"f.csv": content})
    )
    records_df = feed_reader.read_records(files_df, col("received_at"))
    assert collect_sorted_tuples(
        records_df, "nhs_number", "unique_id", "site_code"
    ) == [("1", "last", ""), ("2", "first", "")]


@pytest.mark.parametrize("block_bytes", [1, 7, 9000])
def test_results_are_independent_of_split_boundaries(
    spark, tmp_path, configure, block_bytes
):
    rng = random.Random(block_bytes)
    texts = [
        rng.choice(["", " ", f'"é{n}"', '"' + "long" * block_bytes + '"'])
        for n in range(40)
    ]
    content = "".join(
        text + rng.choice(["\r\n", "\n", "\r"]) for text in ["", '"H"', *texts]
    ).encode()
    numbered_lines = enumerate(content.decode().splitlines(), start=1)
    expected = [
        ("good.csv", line_no, ["H"], text)
        for line_no, text in numbered_lines
        if text.strip()
    ][1:]

    configure(MAX_BLOCK_BYTES_SETTING, block_bytes)
    files_df = list_feed_files(
        spark,
        create_folder_with_files(
            tmp_path, {"good.csv": content, "spoilt.csv": content + b"\xff"}
        ),
    )
    assert (
        collect_sorted_tuples(
            feed_reader.read_lines(files_df),
            "file_name",
            "line_no",
            "header",
            "line_text",
        )
        == expected
    )
    status_df = feed_reader.with_read_status(files_df)
    assert collect_sorted_tuples(status_df, "status", "record_count") == [
        ("error", 0),
        ("loaded", len(expected)),
    ]
    fetched = feed_reader.FetchedFiles(files_df)
    assert collect_sorted_tuples(
        fetched.records(col("received_at")), "_source_file", "_load_seq"
    ) == [row[:2] for row in expected]
    assert collect_sorted_tuples(fetched.files, "status", "checksum")[1:] == [
        ("loaded", hashlib.sha256(content).hexdigest())
    ]
    line_count = len(content.splitlines())
    assert collect_sorted_tuples(
        feed_reader.with_line_count(files_df), "line_count"
    ) == [(line_count,), (line_count + 1,)]


def test_large_file_is_split_across_tasks(spark, tmp_path, configure):
    configure(MAX_BLOCK_BYTES_SETTING, 2_000)
    files_df = list_feed_files(
        spark,
        create_folder_with_files(
            tmp_path, {"bulk.csv": make_feed_bytes(*map(str, range(400)))}
        ),
    )
    partition_counts_df = (
        feed_reader.read_lines(files_df).groupBy(spark_partition_id()).count()
    )
    assert partition_counts_df.count() == spark.sparkContext.defaultParallelism


def test_records_round_trip_through_feed_files(spark, tmp_path):
    rng = random.Random(4)
    records = [
        {
            name: "".join(rng.choices('a "|\\,#é😀\t', k=rng.randrange(5)))
            for name in FIELD_NAMES
        }
        for _ in range(60)
    ]
    raw_df = make_raw_df(spark, records)
    feed_writer.write_feed(raw_df.repartition(3), str(tmp_path))
    for part_file in tmp_path.glob("*.csv"):
        content = part_file.read_bytes()
        assert content.startswith(HEADER) and content.count(b"\n") == content.count(
            b"\r\n"
        )
    permissive_df = feed_reader.read_records(
        list_feed_files(spark, str(tmp_path)), col("received_at")
    )
    assert collect_sorted_tuples(permissive_df, *FIELD_NAMES) == collect_sorted_tuples(
        raw_df, *FIELD_NAMES
    )
    assert collect_sorted_tuples(
        feed_reader.read_well_formed(spark, str(tmp_path)), *FIELD_NAMES
    ) == collect_sorted_tuples(raw_df, *FIELD_NAMES)


def test_export_adds_part_numbers_only_to_split_feeds(spark, tmp_path):
    first_df = make_raw_df(
        spark,
        [{"_source_file": name} for name in ("Flu_1.csv", "MMR_1.csv", "flu_1.csv")],
    ).coalesce(1)
    second_df = make_raw_df(spark, [{"_source_file": "Flu_2.csv"}] * 4).repartition(2)
    vaccine_types_df = create_small_dataframe(
        spark, [("Flu",), ("MMR",), ("RSV",)], "vaccine_type string"
    )
    feed_writer.export_by_type(
        first_df.union(second_df),
        vaccine_types_df,
        str(tmp_path),
        "ORG",
        datetime(2024, 9, 1),
    )
    assert list_file_names(tmp_path) == [
        *[
            f"Flu_Vaccinations_v5_ORG_20240901T00000000-0000{part}.csv"
            for part in (1, 2, 3)
        ],
        "MMR_Vaccinations_v5_ORG_20240901T00000000.csv",
    ]
    assert all(path.read_bytes().startswith(HEADER) for path in tmp_path.iterdir())


@pytest.mark.parametrize("can_set_times", [True, False])
def test_restored_folder_listing_matches_bundle(
    spark, tmp_path, monkeypatch, can_set_times
):
    monkeypatch.setattr(Folder, "can_set_times", lambda _: can_set_times)
    files = [
        ("_a b+%41.csv", datetime(2024, 3, 31, 1, 30, 0, 7), b"x" * 3_000_000),
        ("c.gz", datetime(1999, 1, 1), b""),
    ]
    (tmp_path / "subfolder.csv").mkdir()
    bundle_df = create_small_dataframe(
        spark, files, "file_name string, received_at timestamp_ntz, file_bytes binary"
    )
    restore_folder(bundle_df, str(tmp_path))
    files_df = with_checksum(list_files(spark, str(tmp_path)))
    listed_files = collect_sorted_tuples(
        files_df, "file_name", "received_at", "file_size", "checksum"
    )
    assert listed_files == [
        (name, received_at, len(content), hashlib.sha256(content).hexdigest())
        for name, received_at, content in files
    ]


def test_move_overwrites_target_and_is_idempotent(spark, tmp_path):
    files_df = list_files(
        spark, create_folder_with_files(tmp_path / "from", {"a.csv": b"new"})
    )
    target = create_folder_with_files(tmp_path / "to", {"a.csv": b"old"})
    move_files(files_df, target)
    move_files(files_df, target)
    assert (
        list_file_names(tmp_path / "from") == []
        and (tmp_path / "to" / "a.csv").read_bytes() == b"new"
    )


def test_remote_folder_path_is_not_url_decoded():
    folder = Folder("mock:///landing/100%25 in")
    folder.write_text("a+b.csv", "text")
    folder.move("a+b.csv", (folder / "sub").create())
    assert [path for path, *_ in Folder("mock:///landing").files(recursive=True)] == [
        "100%25 in/sub/a+b.csv"
    ]
    assert (folder / "sub").read_text("a+b.csv") == "text"
    assert folder.is_parent_of(
        "mock://host/landing/100%25 in/sub"
    ) and not folder.is_parent_of("s3a://b/landing/x")


def test_rejects_path_traversal_in_file_name(tmp_path):
    with pytest.raises(ValueError, match="Not a plain file name"):
        Folder(tmp_path / "inner").write_text("../escaped", "text")
    assert not (tmp_path / "escaped").exists()


def test_preview_searches_inbox_before_archive(spark, tmp_path):
    inbox_df = list_feed_files(
        spark,
        create_folder_with_files(
            tmp_path / "inbox", {"z.csv": b'"H"\n\n"in"|"surplus"\n"late"\n\n'}
        ),
    )
    archive_df = list_feed_files(
        spark, create_folder_with_files(tmp_path / "archive", {"a.csv": b'"H"\n"old"'})
    )

    def collect_preview(file_name=None):
        file_df = inspection.find_file([inbox_df, archive_df], file_name)
        return collect_sorted_tuples(
            inspection.preview(file_df, max_lines=2),
            "line_no",
            "cell_text",
            "total_rows",
        )

    assert (
        collect_preview(),
        collect_preview("a.csv"),
        collect_preview("absent.csv"),
    ) == ([(3, "in", 3)], [(2, "old", 1)], [])


def test_preview_reads_largest_readable_file_once_and_skips_smaller_files(
    spark, tmp_path
):
    file_contents = {
        "spoilt.csv": b"\xff" * 9,
        "large.csv": b'"H"\n"x"',
        "medium.csv": b'"H"',
        "gone.csv": b"?",
    }
    files_df = list_feed_files(spark, create_folder_with_files(tmp_path, file_contents))
    (tmp_path / "gone.csv").unlink()
    preview_df = inspection.preview(
        inspection.find_largest_readable_file(files_df), max_lines=5
    )
    assert collect_sorted_tuples(preview_df, "file_name", "cell_text") == [
        ("large.csv", "x")
    ]
    assert get_explain_plan(preview_df).count("MapInArrow") == 1


def test_large_listing_is_not_held_on_driver_or_embedded_in_plan(spark, tmp_path):
    for i in range(100_000):
        (tmp_path / f"{i}.csv").touch()
    tracemalloc.start()
    files_df = list_feed_files(spark, str(tmp_path))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert files_df.count() == 100_000 and peak_bytes < 3_000_000
    assert "LocalTableScan" not in get_explain_plan(files_df)


def test_path_without_scheme_uses_default_file_system(spark):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_fs = hadoop_conf.get("fs.defaultFS")
    hadoop_conf.set("fs.defaultFS", "mock:///")
    try:
        assert (Folder("/data/lake").location, Folder("file:/data").location) == (
            "mock:///data/lake",
            "file:/data",
        )
    finally:
        hadoop_conf.set("fs.defaultFS", original_fs)
