"""Synthetic code lists and value pools, so that a feed can be generated before a site has supplied its own."""

from pyspark.sql import DataFrame, SparkSession

from doseline.session import create_small_dataframe

# The number of doses in a full course of each vaccine type.
DOSES_PER_COURSE = {"Flu": 1, "COVID": 3, "RSV": 1, "HPV": 1, "MMR": 2}

POOLS = {
    "forename": (
        "Avery",
        "Blair",
        "Casey",
        "Devon",
        "Emery",
        "Finley",
        "Harper",
        "Jules",
        "Morgan",
        "Rowan",
    ),
    "surname": (
        "Ashgrove",
        "Birchall",
        "Cedarholm",
        "Elmstead",
        "Hazelwick",
        "Larchmont",
        "Oakhurst",
        "Yewdale",
    ),
    "postcode": ("QA1 1AB", "QA2 7DF", "QB10 3GH", "QC4 9JL", "QD5 2NP", "QE16 8RS"),
    "site_code": ("XA01", "XB02", "XC03", "XD04"),
}
POOLS_WITH_TERMS = {
    "body_site": {"5001": "Left upper arm", "5002": "Right upper arm"},
    "dose_unit": {"6001": "ml"},
}


def starter_vaccine_types(spark: SparkSession) -> DataFrame:
    rows = [
        (
            name,
            f"100{type_id}",
            [
                {"code": f"20{type_id}{dose}", "term": f"{name} dose {dose}"}
                for dose in range(1, num_doses + 1)
            ],
            [
                {
                    "code": f"30{type_id}{maker}",
                    "dose_amount": "0.5",
                    "manufacturer": f"Maker {maker}",
                    "term": name,
                }
                for maker in (1, 2)
            ],
            [{"code": "4001", "term": "Into muscle"}],
        )
        for type_id, (name, num_doses) in enumerate(DOSES_PER_COURSE.items(), start=1)
    ]
    codes_type = "array<struct<code: string, term: string>>"
    products_type = "array<struct<code: string, dose_amount: string, manufacturer: string, term: string>>"
    array_fields = f"procedure_list {codes_type}, product_list {products_type}, route_list {codes_type}"
    return create_small_dataframe(
        spark, rows, f"vaccine_type string, indication_code string, {array_fields}"
    )


def starter_value_pools(spark: SparkSession) -> DataFrame:
    rows = [(pool, value, None) for pool, values in POOLS.items() for value in values]
    rows += [
        (pool, code, term)
        for pool, terms in POOLS_WITH_TERMS.items()
        for code, term in terms.items()
    ]
    return create_small_dataframe(
        spark, rows, "pool_name string, pool_value string, pool_term string"
    )
