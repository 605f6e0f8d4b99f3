"""Helpers for building small test corpora. All text in these tests is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from tests.building import table

# Column names that the operators use internally, added to inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "block bytes component_id copies gaps held_out kept key label lines listed_id n_words node "
    "point pool redacted region row row_id rule score shard size slot spans start tail text_key"
).split()


def generate_text(seed: int, words: int = 120) -> str:
    """Generate seeded sentences and lines from a few common words and many rare pseudo-words."""
    rng, parts = random.Random(seed), []
    syllables = "an ber co dil es fu gra hi ón ju ka lem".split()
    for _ in range(words):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(["the", "of", "a", "in"]) if rng.random() < 0.3 else rare_word
        parts += [word, rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]]
    return "".join(parts[:-1]).capitalize() + "."


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-1, None),
    (-2, ""),
    (-3, " \n\t\r\n"),
    (-4, "One"),
    (-5, generate_text(-5)),
    (-5, generate_text(-5)),
    (-6, generate_text(-5)),
    (None, generate_text(1007)),
    (-8, generate_text(1008, 60_000)),
    (
        -9,
        "É\N{NO-BREAK SPACE}é 😀😀 İ\0x\vy\r\nK\N{KELVIN SIGN} e\N{COMBINING ACUTE ACCENT} ~ 'S",
    ),
    (-10, "z" * 20_000),
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows, adding CONFLICTING_COLUMNS."""
    docs = table(spark, "doc_id BIGINT, text STRING, lang STRING, source STRING", rows)
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return docs.withColumns(
        {"n_chars": length("text").cast("long"), **extra_columns}
    ).coalesce(3)


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
