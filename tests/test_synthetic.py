import math
import re
import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import desc, explode, lit

from doseline.layout import FIELD_NAMES
from doseline.quality.reports import check_digit_outcomes
from doseline.sources.dataset import read_table
from doseline.sources.feed_reader import read_well_formed
from doseline.synthetic import feeds as feeds_module
from doseline.synthetic.feeds import Choice, FeedGenerator
from doseline.synthetic.queries import synth_chosen_events, synth_events
from tests.support import (
    column,
    make_feed_bytes,
    list_file_names,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(spark, awkward_data):
    return lambda name: read_table(spark, str(awkward_data), name)


@pytest.fixture(scope="module")
def generator(tables):
    return FeedGenerator(tables("vaccine_types"), tables("value_pools"))


@pytest.fixture(scope="module")
def records(spark, awkward_data):
    return synth_events(spark, str(awkward_data)).collect()


def assert_matches_distribution(values, probabilities):
    counts = Counter(values)
    assert counts.keys() == probabilities.keys()
    for value, p in probabilities.items():
        assert abs(counts[value] - p * counts.total()) <= 5 * math.sqrt(
            counts.total() * p * (1 - p)
        )


def uniform_distribution(values):
    return dict.fromkeys(values, 1 / len(values))


def test_generates_requested_record_count_for_valid_requests(
    records, generator, tables
):
    record_counts = {1: 200, 2: 4500, 3: 3000, 4: 10}
    expected = [
        (request_id, record_no)
        for request_id, count in record_counts.items()
        for record_no in range(1, count + 1)
    ]
    assert (
        sorted((record.request_id, record.record_no) for record in records) == expected
    )
    assert column(generator.refused(tables("feed_requests")), "request_id") == [5]


def test_sampled_values_match_expected_distributions(records):
    assert_matches_distribution(
        [record.dose_sequence for record in records], {"1": 0.5, "2": 0.3, "3": 0.2}
    )
    assert_matches_distribution(
        [record.action_flag for record in records],
        {"new": 0.85, "update": 0.1, "delete": 0.05},
    )
    assert_matches_distribution(
        [record.person_gender_code for record in records], uniform_distribution("12")
    )
    assert_matches_distribution(
        [record.nhs_number[0] for record in records], uniform_distribution("123456789")
    )
    assert_matches_distribution(
        [int(record.person_dob[:4]) for record in records],
        uniform_distribution(range(1940, 2021)),
    )
    assert_matches_distribution(
        [int(record.person_dob[6:]) for record in records],
        uniform_distribution(range(1, 29)),
    )
    assert_matches_distribution(
        "".join(record.batch_number for record in records),
        uniform_distribution("ABCDEFGHJKLMNPQRSTUVWXYZ23456789"),
    )
    surnames = ["Example", "Back\\slash", "Żółć"]
    pairs = [
        (record.person_surname, record.performing_professional_surname)
        for record in records
    ]
    assert_matches_distribution(
        pairs,
        uniform_distribution(
            [
                (patient, professional)
                for patient in surnames
                for professional in surnames
            ]
        ),
    )


def test_record_fields_are_internally_consistent(records, tables):
    vaccines_by_type = {
        row.vaccine_type: row for row in tables("vaccine_types").collect()
    }
    days_ago = []
    for record in records:
        administered_at, vaccine = (
            datetime.strptime(record.date_and_time, "%Y%m%dT%H%M%S00"),
            vaccines_by_type[record.vaccine_type],
        )
        days_ago.append(
            (datetime(2024, 3, 31, 1, 30) - administered_at) / timedelta(days=1)
        )
        assert record.recorded_date == f"{administered_at:%Y%m%d}"
        assert record.expiry_date == f"{administered_at + timedelta(days=365):%Y%m%d}"
        assert (
            record.location_code == record.site_code
            and record.site_code in record.unique_id_uri
        )
        assert (
            record.site_of_vaccination_term == f"Term {record.site_of_vaccination_code}"
        )
        assert (
            record.indication_code == vaccine.indication_code
            and len(record.batch_number) == 8
        )

        procedure = (
            record.vaccination_procedure_code,
            record.vaccination_procedure_term,
        )
        assert (
            procedure
            == (vaccine.procedure_list[: int(record.dose_sequence)] or [("", "")])[-1]
        )
        product_columns = (
            "vaccine_product_code",
            "vaccine_product_term",
            "vaccine_manufacturer",
            "dose_amount",
        )
        product = tuple(record[name] for name in product_columns)
        valid_products = [
            (entry.code, entry.term, entry.manufacturer, entry.dose_amount)
            for entry in vaccine.product_list
        ]
        assert product in (valid_products or [("", "", "", "")])
        assert (record.route_of_vaccination_code, record.route_of_vaccination_term) in (
            vaccine.route_list or [("", "")]
        )
    assert_matches_distribution(days_ago, uniform_distribution(range(1, 91)))


def test_ids_are_distinct_and_patient_numbers_valid(spark, awkward_data, records):
    ids = {record.unique_id for record in records}
    assert len(ids) == len(records) and all(
        str(uuid.UUID(unique_id, version=4)) == unique_id for unique_id in ids
    )
    assert all(re.fullmatch("[1-9][0-9]{9}", record.nhs_number) for record in records)
    assert column(
        check_digit_outcomes(synth_events(spark, str(awkward_data))), "outcome"
    ) == ["valid"]


def test_records_depend_on_seed_but_not_partitioning(records, generator, tables):
    expected = sorted(
        tuple(record[name] for name in FIELD_NAMES)
        for record in records
        if record.request_id == 3
    )
    single_request_df = tables("feed_requests").filter("request_id = 3")
    reordered_generator = FeedGenerator(
        generator.vaccine_types, generator.value_pools.orderBy(desc("pool_value"))
    )
    assert (
        collect_sorted_tuples(
            reordered_generator.records(single_request_df.repartition(3)), *FIELD_NAMES
        )
        == expected
    )
    reseeded_generator = FeedGenerator(
        generator.vaccine_types, generator.value_pools, seed=1
    )
    assert set(
        collect_sorted_tuples(
            reseeded_generator.records(single_request_df), *FIELD_NAMES
        )
    ).isdisjoint(expected)


def test_written_files_match_generated_records(
    spark, records, generator, tables, tmp_path
):
    feeds_df = generator.write_files(tables("feed_requests"), str(tmp_path))
    assert list_file_names(tmp_path) == column(feeds_df, "file_name")
    assert (
        tmp_path / "Flu_Vaccinations_v5_ORG3_20240331T01300000.csv"
    ).read_bytes() == make_feed_bytes()
    actual_df = read_well_formed(spark, str(tmp_path))
    assert collect_sorted_tuples(actual_df, *FIELD_NAMES) == sorted(
        tuple(record[name] for name in FIELD_NAMES) for record in records
    )
    assert set(column(actual_df, "file_name")) < set(list_file_names(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_large_value_pool_is_sampled_uniformly(
    spark, generator, tables, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(feeds_module, "MAX_BROADCAST_BYTES", broadcast_bytes)
    pool_df = spark.range(200_000).selectExpr(
        "'surname' AS pool_name", "string(id) AS pool_value", "'' AS pool_term"
    )
    generated_df = FeedGenerator(generator.vaccine_types, pool_df).records(
        tables("feed_requests")
    )
    assert_matches_distribution(
        [int(surname) // 20_000 for surname in column(generated_df, "person_surname")],
        uniform_distribution(range(10)),
    )


def test_rejects_path_unsafe_org_codes_without_blocking_other_requests(
    generator, tables, tmp_path
):
    org_codes = explode(lit(["a/b", "x" * 300, "GOOD"]))
    requests_df = (
        tables("feed_requests")
        .filter("request_id = 3")
        .withColumn("org_code", org_codes)
    )
    generator.write_files(requests_df, str(tmp_path))
    assert column(generator.refused(requests_df), "org_code") == ["a/b", "x" * 300]
    assert [name.split("_")[3] for name in list_file_names(tmp_path)] == ["GOOD"]


def test_dose_action_and_time_overrides_apply_to_every_record(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    requested_at = dict(
        collect_sorted_tuples(
            read_table(spark, data_dir, "feed_requests"), "request_id", "requested_at"
        )
    )
    procedures = dict(
        collect_sorted_tuples(
            read_table(spark, data_dir, "vaccine_types"),
            "vaccine_type",
            "procedure_list",
        )
    )
    overrides = [
        (1, "new", None),
        (2, "new", None),
        (5, "update", "20230326T01300000"),
        (3, "delete", "20240229T23595900"),
    ]
    generated_records = synth_chosen_events(spark, data_dir).collect()
    assert (
        len({record.unique_id for record in generated_records})
        == synth_events(spark, data_dir).count()
    )
    for record in generated_records:
        dose, action, time = overrides[record.request_id % 4]
        time = time or f"{requested_at[record.request_id]:%Y%m%dT%H%M%S}00"
        expiry = f"{datetime.strptime(time[:8], '%Y%m%d') + timedelta(days=365):%Y%m%d}"
        assert (record.dose_sequence, record.action_flag, record.date_and_time) == (
            str(dose),
            action,
            time,
        )
        assert (record.recorded_date, record.expiry_date) == (time[:8], expiry)
        assert (
            record.vaccination_procedure_code
            == procedures[record.vaccine_type][:dose][-1].code
        )


def test_overrides_default_to_new_first_doses_at_sampled_times(
    records, generator, tables
):
    generated_df = replace(generator, choice=Choice()).records(tables("feed_requests"))
    expected = sorted(("1", "new", row.date_and_time) for row in records)
    assert (
        collect_sorted_tuples(
            generated_df, "dose_sequence", "action_flag", "date_and_time"
        )
        == expected
    )
