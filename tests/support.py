"""Helpers for building test input and comparing results. All people, numbers and places in the tests are fictional."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from doseline.layout import FIELD_NAMES, HEADER_NAMES, ORGANIZATION_CODE_URI
from doseline.operators.skew import HOT_KEY_ROWS_SETTING
from doseline.sources.folders import MAX_BLOCK_BYTES_SETTING

# Forces small inputs through the large-scale code paths: hot key handling, file splitting and non-broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: 5,
    MAX_BLOCK_BYTES_SETTING: 700,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

RAW_SCHEMA = pa.schema(
    [
        ("_source_file", pa.string()),
        ("_loaded_at", pa.timestamp("us")),
        ("_load_seq", pa.int64()),
    ]
    + [(name, pa.string()) for name in FIELD_NAMES]
)

CLEAN_RECORD = {
    "_source_file": "Flu_Vaccinations_v5_ORG1_20240301T00000000.csv",
    "_loaded_at": datetime(2024, 3, 1),
    "nhs_number": "9000000009",
    "person_forename": "Ada",
    "person_surname": "Example",
    "person_dob": "19800214",
    "person_gender_code": "2",
    "person_postcode": "QA1 1AA",
    "date_and_time": "20240210T10000000",
    "site_code": "S1",
    "site_code_type_uri": ORGANIZATION_CODE_URI,
    "unique_id": "e1",
    "unique_id_uri": "https://issuer.example",
    "action_flag": "new",
    "performing_professional_forename": "Nia",
    "performing_professional_surname": "Nurse",
    "recorded_date": "20240210",
    "primary_source": "TRUE",
    "vaccination_procedure_code": "100",
    "vaccination_procedure_term": "First dose",
    "dose_sequence": "1",
    "vaccine_product_code": "200",
    "vaccine_product_term": "Product A",
    "vaccine_manufacturer": "Maker",
    "batch_number": "B1",
    "expiry_date": "20250101",
    "site_of_vaccination_code": "300",
    "site_of_vaccination_term": "Left arm",
    "route_of_vaccination_code": "400",
    "route_of_vaccination_term": "Into muscle",
    "dose_amount": "0.5",
    "dose_unit_code": "500",
    "dose_unit_term": "ml",
    "indication_code": "600",
    "location_code": "S1",
    "location_code_type_uri": ORGANIZATION_CODE_URI,
}


@contextmanager
def configured(spark: SparkSession, settings: dict) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def make_raw_arrow_table(row_overrides: list[dict]) -> pa.Table:
    """Build one row per dict of overrides to CLEAN_RECORD, with consecutive line numbers."""
    records = [
        CLEAN_RECORD | {"_load_seq": line_no} | overrides
        for line_no, overrides in enumerate(row_overrides, start=2)
    ]
    return pa.Table.from_pylist(records, RAW_SCHEMA)


def make_raw_df(spark: SparkSession, row_overrides: list[dict]) -> DataFrame:
    metadata_fields = [
        "_source_file string",
        "_loaded_at timestamp_ntz",
        "_load_seq bigint",
    ]
    return spark.createDataFrame(
        make_raw_arrow_table(row_overrides),
        ", ".join(metadata_fields + [f"{name} string" for name in FIELD_NAMES]),
    )


def make_patient_number(serial: int) -> str:
    """Return a patient number that is unique to the serial and has a valid check digit."""
    for last_digit in range(2):
        stem = f"8{serial:07d}{last_digit}"
        check_digit = (
            -sum(int(digit) * weight for digit, weight in zip(stem, range(10, 1, -1)))
            % 11
        )
        if check_digit < 10:
            return f"{stem}{check_digit}"
    raise AssertionError("Two stems in a row cannot both be unusable")


def format_feed_line(values) -> str:
    return "|".join(
        '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"' for value in values
    )


def make_record_line(**overrides: str) -> str:
    return format_feed_line((CLEAN_RECORD | overrides)[name] for name in FIELD_NAMES)


def make_feed_bytes(*event_ids: str, **overrides: str) -> bytes:
    """Return the contents of a well-formed feed file with one record per event ID."""
    lines = [
        format_feed_line(HEADER_NAMES),
        *[make_record_line(unique_id=event_id, **overrides) for event_id in event_ids],
    ]
    return "".join(line + "\r\n" for line in lines).encode()


def create_folder_with_files(folder: Path, files: dict[str, bytes]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / f"{name}.tmp").write_bytes(content)
        (folder / f"{name}.tmp").rename(folder / name)
    return str(folder)


def wait_until(condition: Callable[[], bool], seconds: float = 120) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.1)


def get_explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def list_file_names(folder: Path | str) -> list[str]:
    return sorted(path.name for path in Path(folder).iterdir())


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    return [row[0] for row in df.orderBy(order_by or name).select(name).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    conn = duckdb.connect()
    for table_path in data_dir.glob("*.parquet"):
        conn.read_parquet(
            str(table_path / "*.parquet" if table_path.is_dir() else table_path)
        ).create_view(table_path.stem)
    return conn


def assert_matches_sql(
    result: pa.Table, query: str, data_dir: Path, open_columns: tuple[str, ...] = ()
) -> None:
    """Assert that the result matches the query's schema and rows, including duplicates, ignoring `open_columns`."""
    conn = connect_duckdb(data_dir)
    conn.sql(query).create("expected")
    conn.from_arrow(result.drop_columns(list(open_columns))).create("actual")
    actual = conn.table("actual")
    expected = conn.table("expected")
    assert list(zip(actual.columns, map(str, actual.types))) == list(
        zip(expected.columns, map(str, expected.types))
    )
    assert conn.sql("FROM actual EXCEPT ALL FROM expected LIMIT 3").fetchall() == []
    assert conn.sql("FROM expected EXCEPT ALL FROM actual LIMIT 3").fetchall() == []
