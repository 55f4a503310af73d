"""Examples of lake setup and exploration, using scratch lakes built from a dataset's raw table."""

from pyspark.sql import DataFrame, SparkSession

from doseline.functions.times import utc_now
from doseline.lake.catalog import Lake
from doseline.lake.tables import RAW
from doseline.operators.stacking import union_with_labels
from doseline.plans import marts, models
from doseline.sources.dataset import raw_location, read_raw


def _build_populated_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark).bootstrap()
    lake.append(RAW, read_raw(spark, data_dir))
    return lake


def _build_staging_and_facts(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    layers = models.build_refinement_layers(read_raw(spark, data_dir))
    return layers | {
        models.FACTS: marts.event_facts(layers[models.DEDUPLICATED], utc_now())
    }
