"""Detects licences by the digest of their normalized text, using only built-in Spark functions."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    lower,
    regexp_replace,
    replace,
)

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup
from fundtide.llm.corpus import TEXT_KEY_EXPR, repeat_rows, select_texts
from fundtide.llm.license_texts import CATEGORIES, iter_catalogue_entries

# Maps equivalent spellings in licence texts to their canonical form.
SPELLING_VARIANTS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

_WORD_CHARACTERS = r"a-z0-9\p{L}\p{N}"
# Matches the start of a line, including any indentation and comment markers.
_LINE_PREFIX_PATTERN = rf"\n[^{_WORD_CHARACTERS}\n(©]*+"
# Require a symbol, year or placeholder after "copyright", so that wrapped sentences do not match.
_COPYRIGHT_LINE_PATTERN = (
    rf"{_LINE_PREFIX_PATTERN}(?:copyright[ :\t]*(?:\(c\)|©|[0-9]{{4}}|[<\[{{])|©|\(c\) *[0-9]{{4}})[^\n]*"
    rf"(?:{_LINE_PREFIX_PATTERN}all rights reserved)?"
)
# Matches a clause number or letter at the start of a line or after the end of a sentence.
_BULLET_PATTERN = rf"({_LINE_PREFIX_PATTERN}|[.:;](?<=[a-z]{{2}}.) ++)(?:[1-9]\.|\(?[1-9a-z]\))(?=\s++[a-z])"
_DIGEST_SQL = "unhex(sha2(replace({}, '\\n', ''), 256))".format


def normalize_license_text(text: Column) -> Column:
    """Normalize case and spelling, and strip copyright lines, clause numbers and punctuation.

    Only letters, digits and newlines remain. Newlines are removed later, when computing digests.
    """
    text = concat(lit("\n"), lower(text))
    text = regexp_replace(text, _COPYRIGHT_LINE_PATTERN, "\n")
    text = regexp_replace(text, _BULLET_PATTERN, "$1")
    text = regexp_replace(
        text, rf"copyright([^{_WORD_CHARACTERS}]+)owner", "copyright$1holder"
    )
    for variant, canonical in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(replace(text, lit(" ")), rf"[^{_WORD_CHARACTERS}\n]+", "")


def load_license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in catalogue with the columns `license`, `category` and `text`."""
    columns = list(map(list, zip(*iter_catalogue_entries())))
    return spark.createDataFrame(pa.table(columns, ["license", "category", "text"]))


def _build_digest_lookup(catalogue: DataFrame) -> DataFrame:
    entries = catalogue.dropna(subset=["license"]).select(
        "license", "category", normalize_license_text(col("text")).alias("lines")
    )
    hashed = with_sql_columns(entries, digest=_DIGEST_SQL("lines")).filter(
        "digest != " + _DIGEST_SQL("''")
    )
    deduplicated = aggregate(hashed, ["digest"], entry="min(struct(license, category))")
    return deduplicated.select("digest", "entry.*")


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Return each document's detected licences and normalized text digest (`text_sha256`).

    The digest of the full text is looked up in `catalogue` (default: `load_license_catalogue`),
    and a match is returned as `whole_text_license`. Each paragraph and line is also looked up, to
    detect headers and notices. `licenses` is a sorted, comma-separated list of all matches, and
    `category` is their most restrictive category. Matching is exact after normalization, so a text
    that differs by one word does not match.

    Null, empty and unrecognised texts have no licences and a null category. Catalogue entries with
    a null name or no words are ignored. If several entries have the same normalized text, the one
    whose name sorts first is used.
    """
    digest_lookup = lookup(
        _build_digest_lookup(
            load_license_catalogue(docs.sparkSession)
            if catalogue is None
            else catalogue
        ),
        otherwise="shuffle_hash",
    )
    texts = select_texts(docs, f"{TEXT_KEY_EXPR} AS text_key")
    texts = texts.withColumn("lines", normalize_license_text(col("text")))
    texts = with_sql_columns(texts, whole=_DIGEST_SQL("lines"))
    segments_expr = "concat(split(lines, '\\n\\n+'), split(lines, '\\n'))"
    digests_expr = f"array_distinct(array_prepend(transform({segments_expr}, p -> {_DIGEST_SQL('p')}), whole))"
    segment_digests = texts.selectExpr(
        "doc_id", "text_key", "whole", f"explode({digests_expr}) AS digest"
    )
    matches = segment_digests.join(digest_lookup, "digest", "left").filter(
        "digest = whole OR license IS NOT NULL"
    )
    doc_licenses = aggregate(
        matches.withColumn(
            "rank", array_position(lit(list(CATEGORIES)), col("category"))
        ),
        ["doc_id", "text_key", "whole"],
        whole_text_license="max(license) FILTER (WHERE digest = whole)",
        licenses="array_join(sort_array(collect_set(license)), ',')",
        category="max(struct(rank, category)).category",
        copies="count_if(digest = whole)",
    )
    return repeat_rows(doc_licenses, "copies").selectExpr(
        "doc_id",
        "lower(hex(whole)) AS text_sha256",
        "whole_text_license",
        "licenses",
        "category",
    )
