"""Builders for small corpora. All texts are synthetic test data."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterlake.sources.tables import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at nd st ing ly wh ou ea sh".split(),
    "de": "sch ein ung keit ver ber ie ch au ä ö ü ß pf tz ge".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ая щи жд ть ся".split(),
}

# Column names that the operators use internally for intermediate results.
INTERNAL_COLUMN_NAMES = """
    key id checksum found leaf count reading path tokens language start length digest fingerprint
    component node cell first payload original vector cells index_block marks window words col
""".split()


def generate_text(seed: object, num_words: int = 120, lang: str = "en") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    return create_local_df(spark, rows, f"{id_col} long, text string")


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (id, text, language, source) tuples."""
    rows_with_length = ((*row, None if row[1] is None else len(row[1])) for row in rows)
    return create_local_df(spark, rows_with_length, DOCUMENT_SCHEMA)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("the caller's") for name in INTERNAL_COLUMN_NAMES})


def has_clashing_columns(df: DataFrame) -> bool:
    """Return whether the columns added by ``with_clashing_columns`` are unchanged."""
    return {
        value for row in df.select(*INTERNAL_COLUMN_NAMES).collect() for value in row
    } == {"the caller's"}


LONG_TEXT = generate_text("long", 150_000)

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "?!… 42"),
    (5, "Word"),
    (6, LONG_TEXT),
    (7, "x" * 300_000),
    (8, "Ünïcödé 😀 İSTANBUL 日本語のテキスト NUL\0byte"),
    (9, generate_text("repeated")),
    (9, generate_text("repeated")),
    (10, generate_text("one of two with this id")),
    (10, generate_text("the other")),
    (None, generate_text("no id")),
    (-(2**62), generate_text("far id")),
]
