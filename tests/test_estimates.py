"""Tests that compare sketch-based estimates with exact results."""

import math

import pytest

from doseline.analytics.queries import approx_patient_reach, approx_reporting_lag
from doseline.sql_definitions import sql_definition
from tests.support import connect_duckdb


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request, test_data, awkward_data, empty_data):
    return {"large": test_data / "sf0.1", "awkward": awkward_data, "empty": empty_data}[
        request.param
    ]


def test_patient_reach_is_within_five_percent(spark, data_dir):
    exact_counts = {
        row[:4]: row[4]
        for row in connect_duckdb(data_dir)
        .sql(sql_definition("exact_patient_reach"))
        .fetchall()
    }
    estimates = approx_patient_reach(spark, str(data_dir)).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row.approx_patients == pytest.approx(
            exact_counts[row[:4]], rel=0.05, abs=3
        )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags_by_sender = dict(
        connect_duckdb(data_dir).sql(sql_definition("sorted_reporting_lags")).fetchall()
    )
    estimates = approx_reporting_lag(spark, str(data_dir)).collect()
    assert {row.sender: row.event_count for row in estimates} == {
        sender: len(lags) for sender, lags in lags_by_sender.items()
    }
    for sender, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * count)
            max_rank = math.ceil((probability + 0.005) * count) + 1
            assert (
                lags_by_sender[sender][max(min_rank, 1) - 1]
                <= estimate
                <= lags_by_sender[sender][min(max_rank, count) - 1]
            )
