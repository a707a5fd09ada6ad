"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "nu", "ri", "sa", "o"],
    "bb": ["sch", "ein", "ung", "ber", "ü", "tz", "ge", "ach"],
    "cc": ["eau", "que", "é", "tion", "oi", "ré", "ou", "ment"],
}
# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = [
    "row",
    "doc",
    "version",
    "rank",
    "point",
    "stripe",
    "found",
    "words",
    "lines",
    "draw",
    "_key",
    "a.b `c`",
]


def generate_text(rng: Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_random_words(rng: Random, text: str, probability: float) -> str:
    return " ".join(
        generate_text(rng, 1, "bb") if rng.random() < probability else word
        for word in text.split(" ")
    )


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def make_labelled_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def with_colliding_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in [*COLLIDING_COLUMNS, *extra_columns])
    )


def assert_colliding_columns_preserved(result: DataFrame) -> None:
    table = result.toArrow()
    assert len(set(table.column_names)) == len(table.column_names) and len(table)
    assert all(set(table[name].to_pylist()) == {"mine"} for name in COLLIDING_COLUMNS)


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
