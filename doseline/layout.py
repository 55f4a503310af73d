"""Vaccination record schema: 34 text fields, their target types and the lineage columns added at load time."""

from dataclasses import dataclass

# Field requirement levels from the feed specification.
MANDATORY, REQUIRED, OPTIONAL = "M", "R", "O"

# Code lists from the feed specification.
GENDER_CODES = ("0", "1", "2", "9")
ACTIONS = ("new", "update", "delete")
SOURCE_FLAGS = ("TRUE", "FALSE")
DOSE_NUMBERS = ("1", "2", "3", "4", "5", "6", "7", "8", "9")

# Code system for site and location codes.
ORGANIZATION_CODE_URI = "https://directory.example/Id/organization-code"


@dataclass(frozen=True)
class Field:
    """A feed field definition: its input constraints, and its type and name after parsing."""

    name: str
    presence: str
    sql_type: str = "string"
    typed_as: str | None = None
    allowed: tuple[str, ...] = ()
    length_range: tuple[int, int] | None = None

    @property
    def staged_name(self) -> str:
        """The staging column name, with a ``_raw`` suffix if the value still needs parsing."""
        return self.name if self.sql_type == "string" else f"{self.name}_raw"

    @property
    def typed_name(self) -> str:
        return self.typed_as or self.name


# Fields from the feed specification, in file order.
FIELDS = (
    Field("nhs_number", REQUIRED, length_range=(10, 10)),
    Field("person_forename", MANDATORY),
    Field("person_surname", MANDATORY),
    Field("person_dob", MANDATORY, "date"),
    Field("person_gender_code", MANDATORY, allowed=GENDER_CODES),
    Field("person_postcode", MANDATORY, length_range=(0, 8)),
    Field("date_and_time", MANDATORY, "timestamp_ntz", typed_as="vaccination_datetime"),
    Field("site_code", MANDATORY),
    Field("site_code_type_uri", MANDATORY),
    Field("unique_id", MANDATORY),
    Field("unique_id_uri", MANDATORY),
    Field("action_flag", MANDATORY, allowed=ACTIONS),
    Field("performing_professional_forename", OPTIONAL),
    Field("performing_professional_surname", OPTIONAL),
    Field("recorded_date", MANDATORY, "date"),
    Field("primary_source", MANDATORY, "boolean", allowed=SOURCE_FLAGS),
    Field("vaccination_procedure_code", MANDATORY),
    Field("vaccination_procedure_term", REQUIRED),
    Field("dose_sequence", REQUIRED, "int", allowed=DOSE_NUMBERS),
    Field("vaccine_product_code", REQUIRED),
    Field("vaccine_product_term", REQUIRED),
    Field("vaccine_manufacturer", REQUIRED),
    Field("batch_number", REQUIRED, length_range=(0, 100)),
    Field("expiry_date", REQUIRED, "date"),
    Field("site_of_vaccination_code", REQUIRED),
    Field("site_of_vaccination_term", REQUIRED),
    Field("route_of_vaccination_code", REQUIRED),
    Field("route_of_vaccination_term", REQUIRED),
    Field("dose_amount", REQUIRED, "double"),
    Field("dose_unit_code", REQUIRED),
    Field("dose_unit_term", REQUIRED),
    Field("indication_code", REQUIRED),
    Field("location_code", MANDATORY),
    Field("location_code_type_uri", MANDATORY),
)

FIELD_NAMES = tuple(field.name for field in FIELDS)
TYPED_NAMES = tuple(field.typed_name for field in FIELDS)
HEADER_NAMES = tuple(name.upper() for name in FIELD_NAMES)

LINEAGE_TYPES = {
    "_source_file": "string",
    "_loaded_at": "timestamp_ntz",
    "_load_seq": "bigint",
}
LINEAGE = tuple(LINEAGE_TYPES)
LOAD_ORDER = ("_loaded_at", "_source_file", "_load_seq")

# Attribute columns of the patient, site and product dimensions.
PERSON_COLUMNS = (
    "person_forename",
    "person_surname",
    "person_dob",
    "person_gender_code",
    "person_postcode",
)
SITE_COLUMNS = (
    "site_code",
    "site_code_type_uri",
    "location_code",
    "location_code_type_uri",
)
PRODUCT_COLUMNS = (
    "vaccine_product_code",
    "vaccine_product_term",
    "vaccine_manufacturer",
    "dose_unit_code",
    "dose_unit_term",
)
