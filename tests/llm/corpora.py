"""Helpers for building small test corpora. All prose and junk text is synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.literals import literal_dataframe

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "x",
    "ÀB c \x1c\x00 İ",
    "漢字 \U0001f600 é",
    "12 34 !?",
    "a\n\na\r\na\n",
]

_SYLLABLES = {
    "xa": "ta ri no ka mi su".split(),
    "xb": "sch ung ber öl ach ein".split(),
    "xc": "да не ко ли ст ов".split(),
}
LANGUAGES = tuple(_SYLLABLES)


def prose(random: Random, words: int, language: str = "xa") -> str:
    def generate_word() -> str:
        word = "".join(random.choices(_SYLLABLES[language], k=random.randint(1, 4)))
        return word + random.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0]

    return "".join(generate_word() for _ in range(words)).rstrip(" ,.\n") + "."


def junk(random: Random, words: int) -> str:
    tokens = prose(random, words).split()
    return random.choice(
        ["$$$ ".join(tokens), " | ".join(tokens), "!! ".join(tokens).upper()]
    )


def split(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z if ``lower`` is set."""
    text_bytes = (text or "").encode()
    return [
        word.decode() for word in (text_bytes.lower() if lower else text_bytes).split()
    ]


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return literal_dataframe(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add the named columns, plus one with a dotted name, as maps, which Spark cannot sort or hash."""
    return df.withColumns(
        {name: F.create_map(F.lit(name), F.lit(1)) for name in (*column_names, "a.b")}
    )


def assert_conflicting_columns_preserved(rows: Sequence, *column_names: str) -> None:
    assert rows
    assert all(
        row[name] == {name: 1} for row in rows for name in (*column_names, "a.b")
    )


def stored_rows(data_dir: str, table: str) -> dict[int, dict]:
    """Read a Parquet table into a dict of rows keyed by the first column."""
    return {
        next(iter(row.values())): row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }
