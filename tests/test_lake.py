import pytest

from doseline.functions.times import utc_now
from doseline.lake.catalog import Lake
from doseline.lake.tables import RAW, TABLES
from doseline.plans.models import PATIENTS, build_models
from tests.support import column, make_raw_df


def test_model_schemas_match_table_definitions(spark):
    for table_name, model_df in build_models(
        make_raw_df(spark, [{}]), utc_now()
    ).items():
        assert model_df.dtypes == list(TABLES[table_name].columns.items())


def test_new_catalog_discovers_existing_data(spark, lake):
    lake.append(RAW, make_raw_df(spark, [{}, {}]))
    assert (
        Lake(spark, lake.folder.location, prefix=f"again_{lake.prefix}")
        .bootstrap()[RAW]
        .count()
        == 2
    )


def test_two_lakes_cannot_share_a_prefix(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="another lake"):
        Lake(spark, str(tmp_path / "other"), lake.prefix).bootstrap()


def test_lake_path_supports_special_characters(spark, tmp_path):
    lake = Lake(
        spark, str(tmp_path / "the team's 100% lake"), "oddly_placed_"
    ).bootstrap()
    lake.append(RAW, make_raw_df(spark, [{}]))
    assert lake[RAW].count() == 1 and len(lake.objects()) == len(TABLES)
    assert list(
        (tmp_path / "the team's 100% lake" / "raw" / RAW).glob(
            "_load_date=2024-03-01/*.parquet"
        )
    )
