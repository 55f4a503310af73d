"""Schema and table definitions common to every lake."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import trunc

from doseline.layout import (
    FIELD_NAMES,
    FIELDS,
    LINEAGE_TYPES,
    LOAD_ORDER,
    PERSON_COLUMNS,
    PRODUCT_COLUMNS,
    SITE_COLUMNS,
)
from doseline.plans import models
from doseline.plans.marts import EVENT_ATTRIBUTES, EVENT_ID, SUMMARY_COLUMNS

RAW = "raw_vaccinations"
FILE_AUDIT = "ref_file_audit"

_UTC_NOW = "convert_timezone('UTC', localtimestamp())"
COLUMN_DEFAULTS = {
    "_loaded_at": _UTC_NOW,
    "_valid_from": _UTC_NOW,
    "_is_current": "true",
}


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning by ``unit`` (day or month) of the timestamp column ``time``. The partition column ``name``
    holds the first day of each period."""

    name: str
    time: str
    unit: str

    def period(self, timestamp: Column) -> Column:
        return (
            timestamp.cast("date")
            if self.unit == "day"
            else trunc(timestamp.cast("date"), self.unit)
        )


@dataclass(frozen=True)
class Table:
    """A table definition: schema name, column types, sort order for pagination and optional partition spec."""

    schema: str
    columns: dict[str, str]
    order: tuple[str, ...]
    filing: PartitionSpec | None = None

    def column_definitions(self) -> str:
        return ", ".join(
            (
                f"{name} {sql_type} DEFAULT {COLUMN_DEFAULTS[name]}"
                if name in COLUMN_DEFAULTS
                else f"{name} {sql_type}"
            )
            for name, sql_type in self.columns.items()
        )


_PARSED = LINEAGE_TYPES | {field.typed_name: field.sql_type for field in FIELDS}
_VALIDATED = _PARSED | {"validation_status": "string"}
_MART_TYPES = (
    _PARSED
    | {EVENT_ID: "string", "summary_type": "string", "vaccination_date": "date"}
    | dict.fromkeys(("patient_id", "site_id", "vaccine_id"), "bigint")
    | dict.fromkeys(("event_count", "unique_patients", "unique_sites"), "bigint")
)
_AUDIT = {
    "file_id": "bigint",
    "filename": "string",
    "message_id": "string",
    "file_size": "bigint",
    "checksum": "string",
    "received_at": "timestamp_ntz",
    "processed_at": "timestamp_ntz",
    "status": "string",
    "record_count": "bigint",
    "error_message": "string",
}


def _mart_column_types(*columns: str) -> dict[str, str]:
    return {name: _MART_TYPES[name] for name in columns} | {
        "_valid_from": "timestamp_ntz",
        "_is_current": "boolean",
    }


BY_LOAD_DATE = PartitionSpec("_load_date", "_loaded_at", "day")
BY_EVENT_MONTH = PartitionSpec("_event_month", "vaccination_datetime", "month")

TABLES = {
    RAW: Table(
        "raw",
        LINEAGE_TYPES | dict.fromkeys(FIELD_NAMES, "string"),
        LOAD_ORDER,
        BY_LOAD_DATE,
    ),
    models.STAGED: Table(
        "staging",
        LINEAGE_TYPES | {field.staged_name: "string" for field in FIELDS},
        LOAD_ORDER,
    ),
    models.PARSED: Table("intermediate", _PARSED, LOAD_ORDER),
    models.VALIDATED: Table("intermediate", _VALIDATED, LOAD_ORDER),
    models.DEDUPLICATED: Table(
        "intermediate", _VALIDATED | {"_row_rank": "bigint"}, ("unique_id",)
    ),
    models.FACTS: Table(
        "marts",
        _mart_column_types(EVENT_ID, *EVENT_ATTRIBUTES)
        | {"_loaded_at": "timestamp_ntz"},
        (EVENT_ID,),
        BY_EVENT_MONTH,
    ),
    models.PATIENTS: Table(
        "marts",
        _mart_column_types("patient_id", "nhs_number", *PERSON_COLUMNS),
        ("patient_id",),
    ),
    models.SITES: Table(
        "marts", _mart_column_types("site_id", *SITE_COLUMNS), ("site_id",)
    ),
    models.VACCINES: Table(
        "marts", _mart_column_types("vaccine_id", *PRODUCT_COLUMNS), ("vaccine_id",)
    ),
    models.SUMMARY: Table(
        "marts", _mart_column_types(*SUMMARY_COLUMNS), SUMMARY_COLUMNS
    ),
    FILE_AUDIT: Table("reference", _AUDIT, ("file_id",)),
}
SCHEMAS = tuple(dict.fromkeys(table.schema for table in TABLES.values()))
