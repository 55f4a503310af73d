"""Test that shuffle partitions grow in number, not size, as the record count grows. All records are synthetic."""

import uuid
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from doseline.incremental.events import EventStore
from doseline.plans import models
from doseline.plans.refine import build_current_events
from doseline.session import shuffles_sized_for
from doseline.sources.dataset import raw_location, read_raw
from tests.support import (
    column,
    make_patient_number,
    make_raw_arrow_table,
    collect_sorted_tuples,
    wait_until,
)

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ADVISORY_PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NUM_PARTITIONS = 23


@pytest.fixture
def raw(spark, tmp_path, configure):
    """Return enough records for ``NUM_PARTITIONS`` tiny partitions, with AQE configured not to coalesce them."""
    configure("spark.doseline.partitionRecords", 10)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    configure("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    events = [
        {
            "unique_id": f"e{n}",
            "nhs_number": make_patient_number(n),
            "site_code": f"S{n}",
        }
        for n in range(210)
    ]
    changes = [
        event | {"action_flag": action}
        for event, action in zip(events, ["update", "delete"] * 10)
    ]
    pq.write_table(make_raw_arrow_table(events + changes), raw_location(str(tmp_path)))
    return read_raw(spark, str(tmp_path))


@contextmanager
def expecting_a_task_per_partition(spark):
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    tracker = context.statusTracker()

    def get_task_counts() -> set[int]:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id)
            for job in jobs
            if job
            for stage_id in job.stageIds
        ]
        return {stage.numTasks for stage in stages if stage}

    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    wait_until(lambda: NUM_PARTITIONS in get_task_counts(), seconds=5)
    assert spark.conf.get(INITIAL_PARTITIONS_SETTING, None) is None


def test_event_store_initial_load_scales_shuffle_partitions(spark, raw, tmp_path):
    store = EventStore(spark, str(tmp_path / "events"))
    with expecting_a_task_per_partition(spark):
        store.merge(raw)
    assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(
        build_current_events(raw), *store.read().columns
    )


def test_model_build_without_lake_scales_shuffle_partitions(spark, raw):
    with expecting_a_task_per_partition(spark):
        built_models = models.build_models(
            raw, datetime(2024, 3, 2), [models.DEDUPLICATED]
        )
    assert collect_sorted_tuples(
        built_models[models.DEDUPLICATED]
    ) == collect_sorted_tuples(build_current_events(raw))


@pytest.mark.parametrize("session_partitions", [1, 40])
def test_coalescing_does_not_create_oversized_partitions(spark, session_partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", session_partitions)
    # Coalesce as AQE would for a table large enough to keep every core busy.
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    df = session.range(600_000).selectExpr("sha2(string(id), 256) AS key")
    with shuffles_sized_for(df):
        partition_sizes = column(
            df.distinct().groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_sizes) == 600_000 and max(partition_sizes) <= 250_000
    assert session.conf.get(ADVISORY_PARTITION_SIZE_SETTING, None) is None


def test_preserves_configured_advisory_partition_size(spark, configure):
    configure(ADVISORY_PARTITION_SIZE_SETTING, "32m")
    with shuffles_sized_for(spark.range(10)):
        assert spark.conf.get(ADVISORY_PARTITION_SIZE_SETTING) == "32m"
    assert spark.conf.get(ADVISORY_PARTITION_SIZE_SETTING) == "32m"
