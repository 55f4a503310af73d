"""Tests for shuffle volume, storage footprint and per-task input size. All records are synthetic."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, format_string, spark_partition_id

from doseline.identity import linkage
from doseline.incremental.keyed import KeyedTable
from doseline.lake.tables import RAW
from doseline.plans import models, refine
from doseline.session import create_small_dataframe
from doseline.sources import feed_writer
from doseline.sources.dataset import raw_location, read_raw
from doseline.sources.storage import for_each_file
from tests.support import column, list_file_names, make_raw_arrow_table, make_raw_df
from tests.test_linkage import generate_person_records


def test_for_each_file_limits_arrow_batch_size(spark, tmp_path, monkeypatch):
    files_df = spark.range(40, numPartitions=1).selectExpr(
        "id", "binary(repeat(string(id % 10), 1000000)) AS file_bytes"
    )
    map_in_arrow = type(files_df).mapInArrow

    def record_batch_size(batch):
        (tmp_path / f"batch-{batch.nbytes}").touch()
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(files_df), "mapInArrow", spy_map_in_arrow)
    for_each_file(
        files_df,
        lambda file: (
            tmp_path / f"file-{file['id']}-{len(file['file_bytes'])}"
        ).touch(),
    )
    assert len(list(tmp_path.glob("file-*-1000000"))) == 40
    assert (
        max(int(path.name.removeprefix("batch-")) for path in tmp_path.glob("batch-*"))
        < 6 * 2**20
    )


def count_rows_per_partition(df) -> list[int]:
    return column(df.groupBy(spark_partition_id()).count(), "count")


def test_lake_tables_are_read_in_small_splits(spark, lake, configure):
    configure("spark.sql.files.minPartitionNum", 1)
    lake.append(
        RAW,
        make_raw_df(spark, [{}] * 40).repartitionById(
            4, col("_load_seq").cast("int") % 4
        ),
    )
    assert count_rows_per_partition(lake[RAW]) == [40]
    configure("spark.doseline.maxSplitBytes", "8k")
    assert count_rows_per_partition(lake[RAW]) == [10] * 4
    assert (
        lake[RAW].sparkSession is spark
        and spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None
    )


def test_models_built_without_lake_read_events_in_small_splits(spark, configure):
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.files.maxRecordsPerFile", 10)
    configure("spark.doseline.maxSplitBytes", "8k")
    raw_df = make_raw_df(spark, [{"unique_id": f"e{n}"} for n in range(40)])
    for model_df in models.build_models(
        raw_df, datetime(2024, 3, 2), [models.DEDUPLICATED, models.FACTS]
    ).values():
        partition_sizes = count_rows_per_partition(model_df)
        assert sum(partition_sizes) == 40 and max(partition_sizes) <= 10


@pytest.fixture
def four_row_groups(tmp_path) -> str:
    pq.write_table(
        make_raw_arrow_table([{}] * 40), raw_location(str(tmp_path)), row_group_size=10
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    "setting", ["spark.doseline.maxSplitBytes", "spark.sql.files.maxPartitionBytes"]
)
def test_read_raw_uses_lower_split_size_limit(
    spark, four_row_groups, configure, setting
):
    configure(setting, "1k")
    assert count_rows_per_partition(read_raw(spark, four_row_groups)) == [10] * 4


def test_linkage_builds_edges_only_for_shared_match_keys(spark, monkeypatch):
    key_counts, star_edges = [], linkage.star_edges

    def spy_star_edges(df, keys, node):
        key_counts.extend(column(df.groupBy(*keys).count(), "count"))
        return star_edges(df, keys, node)

    monkeypatch.setattr(linkage, "star_edges", spy_star_edges)
    records = generate_person_records()
    assert linkage.link_records(
        refine.parse(refine.stage(make_raw_df(spark, records)))
    ).count() == len(records)
    assert min(key_counts) == 2


def test_lake_append_sorts_each_split_in_separate_task(
    spark, lake, four_row_groups, tmp_path, configure
):
    configure("spark.doseline.maxSplitBytes", "1k")
    lake.append(RAW, read_raw(spark, four_row_groups))
    assert [
        pq.read_metadata(path).num_rows
        for path in (tmp_path / "lake").rglob("*.parquet")
    ] == [10] * 4


def test_keyed_table_targets_at_most_250k_rows_per_bucket(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", order="value")
    table.create(
        spark.range(2_000).selectExpr("id", "0 AS value"),
        about_rows=10_000_000,
        note={},
    )
    assert (
        len(list(tmp_path.rglob("*.parquet"))) >= 40 and table.read().count() == 2_000
    )


def test_single_file_feeds_use_few_staging_files_and_preserve_bytes(
    spark, tmp_path, monkeypatch, configure
):
    staged_files = []

    def spy_for_each_file(df, func):
        staged_files.extend(
            path for path in (tmp_path / "whole").rglob("[!._]*") if path.is_file()
        )
        for_each_file(df, func)

    def read_data_lines(paths) -> list[bytes]:
        return sorted(
            line
            for path in paths
            for line in path.read_bytes().splitlines(keepends=True)[1:]
        )

    # Synthetic names that cover every special character in the feed format.
    names = [
        None,
        "",
        " padded ",
        'a"b',
        "a\\b",
        '\\"',
        "end\\",
        "a|b",
        "two\r\nlines",
        "Zoë 😀",
    ]
    records_df = make_raw_df(
        spark, [{"person_surname": name} for name in names * 9]
    ).repartition(2)
    with_file_name_df = records_df.withColumn(
        "file_name", format_string("%d.csv", col("_load_seq") % 30)
    )
    feeds_df = create_small_dataframe(
        spark, [(f"{i}.csv",) for i in range(31)], "file_name string"
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr(feed_writer, "for_each_file", spy_for_each_file)
    feed_writer.write_single_file_feeds(
        with_file_name_df, feeds_df, str(tmp_path / "whole")
    )
    feed_writer.write_feed(records_df, str(tmp_path / "plain"))
    assert len(staged_files) <= 4 and len(list_file_names(tmp_path / "whole")) == 31
    assert read_data_lines((tmp_path / "whole").glob("*.csv")) == read_data_lines(
        (tmp_path / "plain").glob("*.csv")
    )
    assert [
        len(read_data_lines([tmp_path / "whole" / f"{i}.csv"])) for i in range(31)
    ] == [3] * 30 + [0]
