"""A small edge-case dataset. All of it, including the corrupted text, is synthetic test data.

The keys are skewed: a third of the records share one event id, a third one patient, and a third one site. Many records
have edge-case values, and the files and log lines cover every kind of malformed input that the readers must handle.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doseline.layout import FIELD_NAMES, HEADER_NAMES
from tests.support import (
    CLEAN_RECORD,
    make_feed_bytes,
    format_feed_line,
    make_patient_number,
    make_raw_arrow_table,
    make_record_line,
)

COMMON_EDGE_CASES = [
    None,
    "",
    " ",
    "\t",
    "a|b",
    'say "hi"',
    "back\\slash\\",
    "Żółć 😀",
    "two\r\nlines",
    "x" * 300,
]
EDGE_CASES_BY_FIELD = {
    "nhs_number": [
        "9999999999",
        "ABCDEFGHIJ",
        "9000000050",
        "9000000001",
        "900000000",
        "9000000009\n",
        "９" * 10,
    ],
    "person_forename": [" ADA ", "Adda", "Aad", "Ádá"],
    "person_dob": [
        "20000229",
        "19000229",
        "00000101",
        "2023011",
        "20300101",
        "19800214\n",
        "15821010",
    ],
    "person_gender_code": ["X", " 1"],
    "person_postcode": ["qa11aa", "QA1\t1AA", "QA1  1AA", "NO FIXED ADDRESS"],
    "date_and_time": [
        "20240331T01300001",
        "20240210",
        "20240210T240000",
        "20240210T101060",
        "20240210T1010",
        "20230228",
    ],
    "action_flag": ["UPDATE", " new", "amend", "Delete"],
    "primary_source": ["true", "FALSE", "yes"],
    "dose_sequence": [
        "0",
        "-1",
        "+2",
        " 3\t",
        "1.5",
        "1e1",
        "2147483647",
        "2147483648",
        "-2147483648",
    ],
    "dose_amount": ["5e-1", ".5", "1.", "0,5", " 0.25 ", "-", "1e"],
    "expiry_date": ["20240101", "never"],
    "batch_number": [" b1", "B2"],
    "unique_id_uri": ["https://other.example"],
}
SOURCE_FILES = [
    "Flu_Vaccinations_v5_ORG1_20240301T00000000.csv",
    "Flu_Vaccinations_v5_ORG2_20240302T00000000.csv",
    "MMR_Vaccinations_v5_ORG1_20240303T00000000.csv",
    "Bare_Vaccinations_v5_",
    "flu_x.csv",
    "no|underscores.csv",
]


def write_data_set(output_dir: Path, empty: bool = False) -> Path:
    """Write the dataset as Parquet files. If ``empty`` is set, only the two lookup tables have rows."""
    rng = random.Random(7)
    input_tables = {
        "raw_vaccinations": _raw(rng),
        "archive_files": _make_bundle(
            _make_edge_case_files(rng), datetime(2024, 3, 31, 1, 30)
        ),
        "inbox_files": _make_bundle(
            _make_inbox_files(rng), datetime(2024, 3, 31, 1, 30)
        ),
        "mailbox_log": _make_mailbox_log(),
        "feed_requests": _make_requests(),
    }
    tables = {
        name: table.slice(0, 0) if empty else table
        for name, table in input_tables.items()
    }
    for name, table in (
        tables
        | {"vaccine_types": _make_vaccine_types(), "value_pools": _make_value_pools()}
    ).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def _make_record(rng: random.Random) -> dict:
    def sample_skewed_key(num_keys: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_keys)

    person_id = rng.randrange(60)
    administered_at = datetime(2024, 2, 20) + timedelta(
        days=rng.randrange(14), hours=rng.randrange(2)
    )
    record = {
        "unique_id": f"e{sample_skewed_key(700)}",
        "nhs_number": make_patient_number(sample_skewed_key(150)),
        "person_forename": ["Ada", "Ida", "Adam", "Bo"][person_id % 4],
        "person_surname": ["Example", "Exemple", "Sample"][person_id % 3],
        "person_dob": f"19{50 + person_id % 5 * 10}0225",
        "site_code": f"S{sample_skewed_key(6)}",
        "date_and_time": administered_at.strftime("%Y%m%dT%H%M%S00"),
        "action_flag": rng.choice(["new", "new", "new", "update", "delete"]),
        "dose_sequence": rng.choice("1123"),
        "vaccine_product_code": rng.choice(["200", "201", "999"]),
    }
    if rng.random() < 0.3:
        record[rng.choice(FIELD_NAMES)] = rng.choice(COMMON_EDGE_CASES)
    if rng.random() < 0.4:
        field = rng.choice(list(EDGE_CASES_BY_FIELD))
        record[field] = rng.choice(EDGE_CASES_BY_FIELD[field])
    return record


def _raw(rng: random.Random) -> pa.Table:
    load_times = [
        datetime(2024, 2, 25, 0, 0, 0, 120000),
        datetime(2024, 3, 31, 1, 30),
        datetime(2024, 5, 1),
    ]
    records = [
        _make_record(rng)
        | {
            "_source_file": rng.choice(SOURCE_FILES),
            "_loaded_at": rng.choice(load_times),
            "_load_seq": n,
        }
        for n in range(1200)
    ]
    reloaded = [
        record | {"_loaded_at": datetime(2024, 6, 1)} for record in records[:60]
    ]
    header_like_record = dict(zip(FIELD_NAMES, HEADER_NAMES)) | {"_load_seq": 5000}
    return make_raw_arrow_table(
        records + reloaded + records[50:80] + [records[0]] * 40 + [header_like_record]
    )


def _make_edge_case_files(rng: random.Random) -> dict[str, bytes]:
    def make_lines(count: int) -> list[str]:
        return [
            make_record_line(
                **{name: value or "" for name, value in _make_record(rng).items()}
            )
            for _ in range(count)
        ]

    header = format_feed_line(HEADER_NAMES)
    reversed_column_lines = [
        format_feed_line(reversed(HEADER_NAMES)),
        format_feed_line(CLEAN_RECORD[name] for name in reversed(FIELD_NAMES)),
    ]
    malformed_lines = [
        '"NHS_NUMBER"|"UNIQUE_ID"|"NHS_NUMBER"|"site_code"|""|"EXTRA"|"EXTRA"',
        '"1"|"a"|"2"|"b"|"c"|"d"|"e"',
        '"1"|"short"',
        '"1","a" "2";"b"|"c"|"d"|"e"|"surplus"',
        '1|"shifted"|"left"',
        '"1"|"cut \\" off',
        'x\\"a\\n\\\\"|"b\\""|" \x0b"',
        "END OF FILE",
        " \t ",
        "﻿",
        '"NHS_NUMBER"|"UNIQUE_ID"|"NHS_NUMBER"|"site_code"|""|"EXTRA"|"EXTRA"',
    ]
    return {
        "Flu_Vaccinations_v5_ORG1_bulk.csv": "\r\n".join(
            [header, *make_lines(120), ""]
        ).encode(),
        "Flu_lone cr+%41 (1).csv": "\r".join([header, *make_lines(5)]).encode(),
        "MMR_lf[1]{a}*?.csv": (
            "\n" * 900 + " \t\n" + "\n\n".join([header, *make_lines(5)])
        ).encode(),
        "Flu_mark_é.csv": "\r\n".join([header, *make_lines(2), ""]).encode("utf-8-sig"),
        "_hidden.csv": make_feed_bytes("h1"),
        ".csv": make_feed_bytes("h2"),
        "backwards.csv": "\r\n".join(reversed_column_lines).encode(),
        "broken.csv": "\r\n".join(malformed_lines).encode(),
        "unquoted.csv": b'NHS_NUMBER|UNIQUE_ID\n1|2\n"3"\n',
        "late_latin_1.csv": "\r\n".join([header, *make_lines(150), ""]).encode()
        + "é".encode("latin-1"),
        "utf_16.csv": make_feed_bytes("w1").decode().encode("utf-16"),
        "surrogate.csv": make_feed_bytes("w2") + b"\xed\xa0\x80",
        "header_only.csv": make_feed_bytes(),
        "header_only_again.csv": make_feed_bytes(),
        "blank.csv": b"\xef\xbb\xbf\r\n \r\n",
        "empty.csv": b"",
        "also_empty.csv": b"",
        "upper.CSV": make_feed_bytes("u1"),
        "partial.csv.tmp": make_feed_bytes("u2"),
    }


def _make_inbox_files(rng: random.Random) -> dict[str, bytes]:
    inbox_overrides = {
        "backwards.csv": b"\xff",
        "utf_16.csv": make_feed_bytes("w1"),
        "only_here.csv": make_feed_bytes("n"),
    }
    files = _make_edge_case_files(rng) | inbox_overrides
    return {
        name: content
        for name, content in files.items()
        if name not in (".csv", "Flu_mark_é.csv")
    }


def _make_bundle(files: dict[str, bytes], start: datetime) -> pa.Table:
    received_times = [
        start + timedelta(days=i // 2 * 9, microseconds=i % 2 * 120_450)
        for i in range(len(files))
    ]
    return pa.table(
        {
            "file_name": list(files),
            "received_at": received_times,
            "file_bytes": list(files.values()),
        }
    )


def log_line(
    message_id: object, event: str, timestamp: str, **overrides: object
) -> str:
    entry = {
        "timestamp": timestamp,
        "event": event,
        "message_id": message_id,
        "filename": SOURCE_FILES[0],
        "size": 1,
    }
    return json.dumps(entry | overrides)


def _make_mailbox_log() -> pa.Table:
    start_event = "move_to_processing"
    noon = "2024-03-31T12:00:00"
    lines = [
        log_line("on time", start_event, "2024-03-31T00:55:00"),
        log_line("on time", "archive", "2024-03-31T01:05:00", worker={"slot": 1}),
        log_line("slow", start_event, "2024-03-31T01:55:00", filename=SOURCE_FILES[1]),
        log_line(
            "slow",
            "error",
            "2024-03-31T02:05:00.000001",
            filename=SOURCE_FILES[1],
            error='no "work" folder',
        ),
        log_line("slow", "error", noon, filename=SOURCE_FILES[2], error=7),
        log_line(
            "open", start_event, "2024-03-31T11:49:59.5", filename="never loaded.csv"
        ),
        log_line("just begun", start_event, "2024-03-31T11:50:00", size="large"),
        log_line(
            "no start", "archive", noon, filename="archived only.csv", error="ignored"
        ),
        " " + log_line("padded", "archive", noon) + " ",
        log_line(42, "archive", noon),
        log_line(None, "archive", noon),
        log_line("odd name", "archive", noon, filename=["a"]),
        log_line("odd event", "ARCHIVE", noon),
        *[
            log_line("odd time", start_event, ts)
            for ts in ("2024-02-30T00:00:00", "2024-03-31 12:00:00", noon + "Z")
        ],
        log_line("cut off", start_event, noon)[:-1],
        log_line("glued", start_event, noon) * 2,
        log_line("trailing", start_event, noon) + " x",
        f"[{log_line('in a list', start_event, noon)}]",
        log_line("single quotes", start_event, noon).replace('"', "'"),
        "",
        "null",
    ]
    return pa.table(
        {"log_date": [date(2024, 3, 31)] * 2 * len(lines), "log_line": lines * 2}
    )


def _make_requests() -> pa.Table:
    return pa.table(
        {
            "request_id": range(1, 8),
            "vaccine_type": ["Flu", "Flu", "MMR", "Bare", "flu", "MMR", "Flu"],
            "org_code": [None, "ABC123", "O R+G%", "ORG1", "ORG1", "ORG2", "ORG3"],
            "num_records": pa.array([None, 4500, 3000, 10, 5, -3, 0], pa.int32()),
            "requested_at": [
                datetime(2024, 3, 31, 1, 30, 0, micros) for micros in range(7)
            ],
        }
    )


def _make_vaccine_types() -> pa.Table:
    def make_entries(*codes: str, **extra_fields: str) -> list[dict]:
        return [
            {"code": code, "term": f"Term {code}", **extra_fields} for code in codes
        ]

    product_fields = {"manufacturer": "Maker", "dose_amount": "0.5"}
    return pa.table(
        {
            "vaccine_type": ["Flu", "MMR", "Bare"],
            "indication_code": ["600", "601", "602"],
            "procedure_list": [make_entries("100"), make_entries("101", "100"), []],
            "product_list": [
                make_entries("200", "201", **product_fields),
                make_entries("202", **product_fields),
                [],
            ],
            "route_list": [make_entries("400", "401"), make_entries("401"), []],
        }
    )


def _make_value_pools() -> pa.Table:
    pools = {
        "forename": ["Ada", 'Bo "B"'],
        "surname": ["Example", "Back\\slash", "Żółć"],
        "postcode": ["QA1 1AA"],
        "site_code": ["S1", "S2"],
        "body_site": ["300", "301"],
        "dose_unit": ["500"],
    }
    return pa.Table.from_pylist(
        [
            {
                "pool_name": name,
                "pool_value": value,
                "pool_term": f"Term {value}" if value.isdigit() else None,
            }
            for name, values in pools.items()
            for value in values
        ]
    )
