"""Helpers for reading corpus tables and joining findings back to their documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from fundtide.joins import lookup

TEXT_EXPR = "make_valid_utf8(coalesce(string(text), ''))"

# Secondary join key that distinguishes rows with the same (or null) id but different text.
TEXT_KEY_EXPR = f"xxhash64({TEXT_EXPR})"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Caps the size of the array exploded to repeat a row, regardless of the repeat count.
_REPEAT_CHUNK_SIZE = 1 << 16


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    The default batch has 10,000 rows. With long texts, the JVM and every Python worker then retain
    buffers many times larger than this limit. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read `documents`, `labels`, `benchmark` or `pages` from a directory of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select `doc_id`, `text` as non-null valid UTF-8, and any extra SQL expressions."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text", *extra_exprs
    )


def in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate for whether `doc_id` hashes to `fold` of `num_folds` stable folds."""
    return f"(crc32(binary(string(doc_id))) % {num_folds} <=> {fold})"


def sample_by_hash(
    df: DataFrame, hash_col: Column, sample_size: int, row_count: int
) -> DataFrame:
    """Return a deterministic sample: the `sample_size` rows with the smallest 64-bit `hash_col`.

    A sort with a limit would send `sample_size` rows from every partition to one task. To avoid
    that, the `row_count` input rows are prefiltered to about twice the sample size, using a hash
    threshold that is raised if too few rows pass.
    """
    target_count = 2 * sample_size
    while target_count < row_count:
        candidates_df = df.filter(
            hash_col < (target_count << 64) // row_count - (1 << 63)
        )
        if candidates_df.count() >= sample_size:
            return candidates_df.orderBy(hash_col).limit(sample_size)
        target_count *= 4
    return df.orderBy(hash_col).limit(sample_size)


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    lookup_df = lookup(ids_df.selectExpr("doc_id AS listed_id").distinct())
    return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["listed_id"]), how)


def exclude_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is not in `ids_df` (null-safe anti join)."""
    return _filter_by_id(docs, ids_df, "left_anti")


def include_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is in `ids_df` (null-safe semi join)."""
    return _filter_by_id(docs, ids_df, "left_semi")


def join_findings(docs: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Left join `docs`, nested in a `row` struct, to `findings_df` on `doc_id` and `text_key`."""
    keyed_df = docs.selectExpr(
        "struct(*) AS row", "doc_id AS row_id", f"{TEXT_KEY_EXPR} AS row_key"
    )
    joined_df = keyed_df.join(
        lookup(findings_df), expr("row_id <=> doc_id AND row_key = text_key"), "left"
    )
    return joined_df.drop("row_id", "row_key", "doc_id", "text_key")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in `count_col`, then drop that column."""
    chunk_starts = f"explode(sequence(0L, {count_col}, {_REPEAT_CHUNK_SIZE}L)) AS _done"
    copies = f"explode(array_repeat(true, int(least({count_col} - _done, {_REPEAT_CHUNK_SIZE})))) AS _copy"
    return (
        df.selectExpr("*", chunk_starts)
        .selectExpr("*", copies)
        .drop(count_col, "_done", "_copy")
    )
