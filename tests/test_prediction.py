"""Tests evaluating the prediction models on held-out data against simple baselines computed here."""

from collections import Counter, defaultdict, namedtuple
from datetime import date, timedelta
from functools import cache
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from doseline.plans.queries import dedup_events
from doseline.plans.refine import build_current_events
from doseline.plans.refine import build_current_events
from doseline.prediction import queries
from doseline.prediction.demand import forecast_doses
from doseline.prediction.products import impute_products
from doseline.prediction.returns import predict_returns
from doseline.sources.dataset import read_table
from doseline.sql_definitions import sql_definition
from tests.support import connect_duckdb, make_raw_df, collect_sorted_tuples

Event = namedtuple(
    "Event",
    "unique_id nhs_number vaccine_type vaccination_date site_code dose_sequence product",
)
FORECAST_START = date(2024, 5, 6)
OPEN_FROM = date(2024, 4, 1)


@pytest.fixture(params=["sf0.01", "sf0.1", "awkward", "empty"])
def data_dir(request, test_data, awkward_data, empty_data):
    return {"awkward": awkward_data, "empty": empty_data}.get(
        request.param, test_data / request.param
    )


@cache
def events_of(data_dir) -> list[Event]:
    columns = ", ".join(Event._fields).replace("product", "vaccine_product_code")
    return [
        Event(*row)
        for row in connect_duckdb(data_dir)
        .sql(sql_definition("dated_events"))
        .project(columns)
        .fetchall()
    ]


def test_product_imputation_outperforms_per_site_mode_baseline(spark, data_dir):
    products = connect_duckdb(data_dir).sql(
        "SELECT unnest(product_list).code FROM vaccine_types"
    )
    valid_codes = {code for (code,) in products.fetchall()}
    labelled = [event for event in events_of(data_dir) if event.product in valid_codes]
    held_out = [event for event in labelled if event.vaccination_date.day % 5 == 0]
    missing = [
        event for event in events_of(data_dir) if not (event.product or "").strip(" ")
    ]
    train_counts = defaultdict(Counter)
    for event in set(labelled) - set(held_out):
        train_counts[event.site_code, event.vaccine_type][event.product] += 1

    rows = queries.impute_product_code(spark, str(data_dir)).collect()
    expected_splits = [(event.unique_id, "held_out") for event in held_out] + [
        (event.unique_id, "missing") for event in missing
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected_splits)
    predictions = {row.unique_id: row.predicted_code for row in rows}
    assert set(predictions.values()) <= {
        code for counts in train_counts.values() for code in counts
    }
    if len(held_out) >= 1000:
        mode_by_group = {
            group: min(counts, key=lambda code: (-counts[code], code))
            for group, counts in train_counts.items()
        }
        baseline_accuracy = fmean(
            mode_by_group.get((event.site_code, event.vaccine_type)) == event.product
            for event in held_out
        )
        assert (
            fmean(predictions[event.unique_id] == event.product for event in held_out)
            > baseline_accuracy
        )


def test_held_out_products_do_not_leak_into_training(spark, awkward_data):
    held_out_record = {
        "unique_id": "held out",
        "date_and_time": "20240210",
        "vaccine_product_code": "201",
    }
    other_site_record = {
        "date_and_time": "20240211",
        "site_code": "S2",
        "_source_file": "x",
        "vaccination_procedure_code": "1",
    }
    vaccine_types_df = read_table(spark, str(awkward_data), "vaccine_types")
    for records, expected in (
        ([held_out_record], None),
        ([held_out_record, other_site_record], "200"),
    ):
        imputed_df = impute_products(
            build_current_events(make_raw_df(spark, records)), vaccine_types_df
        )
        assert collect_sorted_tuples(imputed_df, "predicted_code") == [(expected,)]


def test_return_model_outperforms_training_base_rates(spark, data_dir):
    second_dose_dates = defaultdict(list)
    for event in events_of(data_dir):
        if event.dose_sequence == 2:
            second_dose_dates[event.nhs_number, event.vaccine_type].append(
                event.vaccination_date
            )

    def has_returned(first_dose: Event) -> bool:
        return_dates = second_dose_dates[first_dose.nhs_number, first_dose.vaccine_type]
        return any(
            1 <= (day - first_dose.vaccination_date).days <= 90 for day in return_dates
        )

    def get_split(first_dose: Event) -> str:
        if first_dose.vaccination_date >= OPEN_FROM:
            return "open"
        return "held_out" if first_dose.nhs_number[-1] in "01" else "train"

    first_doses = [
        event
        for event in events_of(data_dir)
        if event.dose_sequence == 1 and event.nhs_number != "9999999999"
    ]
    rows = queries.second_dose_return_model(spark, str(data_dir)).collect()
    labels = [
        (dose.unique_id, get_split(dose), has_returned(dose)) for dose in first_doses
    ]
    assert sorted(row[:3] for row in rows) == sorted(labels)
    predictions = {row.unique_id: row.return_probability for row in rows}
    assert all(0 <= probability <= 1 for probability in predictions.values())

    train, held_out = (
        [dose for dose in first_doses if get_split(dose) == split]
        for split in ("train", "held_out")
    )
    if len(held_out) >= 2000:
        overall_rate = fmean(map(has_returned, train))
        vaccine_types = {dose.vaccine_type for dose in train}
        rate_by_type = {
            name: fmean(
                has_returned(dose) for dose in train if dose.vaccine_type == name
            )
            for name in vaccine_types
        }

        def compute_brier_score(predict) -> float:
            return fmean((predict(dose) - has_returned(dose)) ** 2 for dose in held_out)

        per_type_score = compute_brier_score(
            lambda dose: rate_by_type.get(dose.vaccine_type, overall_rate)
        )
        assert (
            compute_brier_score(lambda dose: predictions[dose.unique_id])
            < per_type_score
            < compute_brier_score(lambda _: overall_rate)
        )


def test_held_out_patient_outcomes_do_not_leak_into_training(spark, awkward_data):
    events_df = dedup_events(spark, str(awkward_data))
    no_held_out_returns_df = events_df.filter(
        "NOT (dose_sequence = 2 AND right(nhs_number, 1) IN ('0', '1'))"
    ).repartition(3)
    expected, actual = (
        collect_sorted_tuples(predict_returns(df, OPEN_FROM).drop("came_back"))
        for df in (events_df, no_held_out_returns_df)
    )
    assert expected == actual


def test_forecast_outperforms_trailing_mean_baseline(spark, data_dir):
    counts = Counter(
        (event.vaccine_type, event.vaccination_date) for event in events_of(data_dir)
    )
    vaccine_types = [
        name
        for (name,) in connect_duckdb(data_dir)
        .sql("SELECT vaccine_type FROM vaccine_types")
        .fetchall()
    ]
    forecast_keys = [
        (name, FORECAST_START + timedelta(days=offset))
        for name in vaccine_types
        for offset in range(14)
    ]
    rows = queries.forecast_daily_doses(spark, str(data_dir)).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts[key]) for key in forecast_keys
    )
    assert all(0 <= row.predicted_count < float("inf") for row in rows)
    if sum(row.actual_count for row in rows) >= 500:
        lookback_dates = [FORECAST_START - timedelta(days=lag) for lag in range(1, 29)]
        mean_by_type = {
            name: fmean(counts[name, day] for day in lookback_dates)
            for name in vaccine_types
        }
        baseline_error = sum(
            abs(row.actual_count - mean_by_type[row.vaccine_type]) for row in rows
        )
        assert (
            sum(abs(row.actual_count - row.predicted_count) for row in rows)
            < baseline_error
        )


def test_forecast_does_not_use_future_data(spark, awkward_data):
    events_df = dedup_events(spark, str(awkward_data))
    vaccine_types_df = read_table(spark, str(awkward_data), "vaccine_types")
    start_date = date(2024, 2, 28)
    history_df = events_df.filter(
        col("vaccination_datetime").cast("date") < start_date
    ).repartition(3)
    actual, expected = (
        collect_sorted_tuples(
            forecast_doses(df, vaccine_types_df, start_date).drop("actual_count")
        )
        for df in (events_df, history_df)
    )
    assert actual == expected and any(row[-1] > 0 for row in actual)


def test_forecast_uses_full_event_history(spark, awkward_data):
    vaccine_types_df = read_table(spark, str(awkward_data), "vaccine_types")
    recent_records = [
        {"unique_id": str(day), "date_and_time": f"202404{day}T10000000"}
        for day in range(17, 31)
    ]
    old_monday_records = [
        {"unique_id": f"old {i}", "date_and_time": "20200106T10000000"}
        for i in range(100)
    ]

    def forecast_first_monday(records: list[dict]) -> float:
        forecast_df = forecast_doses(
            build_current_events(make_raw_df(spark, records)),
            vaccine_types_df,
            FORECAST_START,
            days=1,
        )
        return forecast_df.filter("vaccine_type = 'Flu'").first().predicted_count

    assert (
        forecast_first_monday(recent_records + old_monday_records)
        > 3 * forecast_first_monday(recent_records)
        > 0
    )
