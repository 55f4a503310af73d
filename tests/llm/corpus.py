"""Helpers for building small test corpora. All texts and languages in these tests are synthetic."""

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from doseline.session import create_small_dataframe

SYLLABLES = {
    "aa": "ka lo mi nu ta re so vi pe da".split(),
    "bb": "sch ung ber ein tz pf keit ach st ü".split(),
    "cc": "ро ми ст ва не ко ли ды зу я".split(),
}


def make_prose(seed: int, num_words: int = 80, language: str = "aa") -> str:
    """Generate eight-word sentences from the syllables of a synthetic language."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 8]).capitalize() + "."
        for start in range(0, num_words, 8)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "1234 !!! 5678",
    "One",
    "ÉCOLE École  école x   İ 😀\x00 \x00 <|endoftext|> it's\n\n  end ",
    "é" * 9_000,
    make_prose(99, 200_000),
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame. Ids are sequential from 0 unless ``columns`` includes ``doc_id``."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["aa"] * len(texts),
        "source": ["s"] * len(texts),
    }
    schema = "doc_id long, text string, lang string, source string"
    return create_small_dataframe(
        spark, list(zip(*(defaults | columns).values())), schema
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns, and one whose name needs quoting."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in ("row", "key", "found", "count", "label", "a.b", *extra_names)
        }
    )


def collect_sorted(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()
