"""Filters low-quality documents with two fixed rules and an isolation forest on rule statistics."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from fundtide.frames import aggregate, with_sql_columns
from fundtide.llm.corpus import TEXT_EXPR, sample_by_hash, select_texts
from fundtide.llm.isolation_forest import IsolationForest
from fundtide.llm.texts import (
    UPPERCASE,
    UTF8_CONTINUATION_BYTES,
    LETTERS,
    SYMBOLS,
    WHITESPACE,
    TextBuffer,
    flag_repeated_lines,
    flag_repeated_words,
    slice_batches,
    segment_sums,
)
from fundtide.storage import scratch, stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
NUM_TREES = 200
ROWS_PER_TREE = 32

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letterless_words",
)

# Isolation forest features as (numerator, denominator, smoothing weight). Each ratio is smoothed
# towards the corpus-wide ratio so that noise alone does not make a short text an outlier. It is
# then squared, which keeps variation among normal texts small relative to low-quality ones.
_RATIO_FEATURES = (
    ("n_words", "word_chars", 150),
    ("n_symbols", "word_chars", 150),
    ("n_capitals", "word_chars", 150),
    ("n_letterless_words", "n_words", 30),
    ("n_repeat_words", "n_words", 30),
    ("n_dup_lines", "n_lines", 10),
)
_SCORE_BINS = 1000


def _compute_text_statistics(column: pa.Array) -> pa.RecordBatch:
    """Compute the `STATISTICS` and `base_failed` flag for each text."""
    texts = TextBuffer(column)
    words, lines = texts.words(), texts.lines()
    has_word = np.diff(np.searchsorted(words.start, lines.end), prepend=0) > 0
    repeat_counts = segment_sums(
        flag_repeated_words(words, texts.hashes(words), REPEAT_WINDOW), words.offsets
    )
    values = [
        words.counts,
        np.diff(texts.bounds) - texts.count(WHITESPACE + UTF8_CONTINUATION_BYTES),
        texts.count(SYMBOLS),
        segment_sums(flag_repeated_lines(texts, lines) & has_word, lines.offsets),
        repeat_counts,
        segment_sums(has_word, lines.offsets),
        texts.count(UPPERCASE),
        segment_sums(texts.count(LETTERS, words.start) == 0, words.offsets),
    ]
    failed = (words.counts < MIN_WORDS) | (
        100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
    )
    return pa.record_batch([*values, failed], [*STATISTICS, "base_failed"])


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Compute each document's `STATISTICS` and `base_failed` flag (too short or too repetitive).

    Words are split on ASCII whitespace, and lines without words are ignored. `word_chars` counts
    code points in words, `n_symbols` characters in `#*$%&|<>`, `n_dup_lines` lines that duplicate
    an earlier line, and `n_repeat_words` words in any 5-gram that occurs more than once in the
    text. Null or empty text gets all-zero statistics and fails.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield _compute_text_statistics(batch["text"]).add_column(
                0, "doc_id", batch["doc_id"]
            )

    bigint_fields = ", ".join(f"{name} BIGINT" for name in ("doc_id", *STATISTICS))
    return select_texts(docs).mapInArrow(
        compute_batch_statistics, f"{bigint_fields}, base_failed BOOLEAN"
    )


def _build_features(
    statistics: pa.RecordBatch | pa.Table, corpus_ratios: Sequence[float]
) -> np.ndarray:
    smoothed_ratios = [
        (statistics[numerator].to_numpy() + weight * prior)
        / (statistics[denominator].to_numpy() + weight)
        for (numerator, denominator, weight), prior in zip(
            _RATIO_FEATURES, corpus_ratios
        )
    ]
    return np.column_stack(smoothed_ratios) ** 2


@dataclass(frozen=True)
class QualityFilter:
    """A fitted filter: corpus-wide ratios (`usual`), a `forest` and an inclusive score `threshold`."""

    usual: Sequence[float]
    forest: IsolationForest
    threshold: float = 1.0

    def _scores(self, statistics: pa.RecordBatch | pa.Table) -> np.ndarray:
        return self.forest.scores(_build_features(statistics, self.usual))

    def anomaly_score(self) -> Column:
        """Return the anomaly score column for the output of `compute_rule_statistics`."""

        @arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self._scores(pa.record_batch(list(columns), list(STATISTICS)))
            )

        return score(*STATISTICS)

    def keeps(self) -> Column:
        """Return a batch or streaming predicate: `text` passes the fixed rules and the forest."""

        @arrow_udf("boolean")
        def passes_filter(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            statistics = pa.Table.from_batches(
                _compute_text_statistics(batch["text"]) for batch in batches
            )
            is_inlier = self._scores(statistics) <= self.threshold
            return pa.array(is_inlier & ~statistics["base_failed"].to_numpy())

        return passes_filter(expr(TEXT_EXPR))


def calibrate_threshold(scored: DataFrame, labels: DataFrame) -> float:
    """Return the `anomaly_score` threshold that misclassifies the fewest labelled rows.

    Uses a score histogram over all labelled rows. Ties resolve to the median threshold, except
    that the result is 1 if rejecting nothing is equally good (for example, without labels).
    """
    valid_labels = labels.filter("quality IN (0, 1)")
    votes = aggregate(valid_labels, ["doc_id"], votes="sum(if(quality = 1, 1, -1))")
    binned = with_sql_columns(scored, step=f"ceil(anomaly_score * {_SCORE_BINS})").join(
        votes, "doc_id"
    )
    gains = np.zeros(_SCORE_BINS + 1, np.int64)
    for bin_index, gain in aggregate(binned, ["step"], gain="sum(votes)").collect():
        gains[bin_index] = gain
    cumulative_gain = gains.cumsum()
    best_bins = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return (
        1.0
        if best_bins[-1] == _SCORE_BINS
        else int(best_bins[len(best_bins) // 2]) / _SCORE_BINS
    )


def fit_quality_filter(
    statistics: DataFrame,
    labels: DataFrame,
    num_trees: int = NUM_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> QualityFilter:
    """Fit an isolation forest on documents that pass the fixed rules, and calibrate its threshold.

    `statistics` is the materialised output of `compute_rule_statistics`. `labels` has a `doc_id`
    and a `quality` of 0 or 1; other rows are ignored. Each tree is fitted on `rows_per_tree`
    documents, so at most `num_trees * rows_per_tree` rows are collected. Small trees work best:
    low-quality documents form clusters, whose members would mask each other in a large sample.
    """
    passing = statistics.filter("NOT base_failed")
    ratio_exprs = (
        f"coalesce(try_divide(sum({numerator}), sum({denominator})), 0D)"
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    row_count, *corpus_ratios = passing.selectExpr("count(*)", *ratio_exprs).first()
    sample = sample_by_hash(
        passing, xxhash64("doc_id", *STATISTICS), num_trees * rows_per_tree, row_count
    )
    forest = IsolationForest(
        _build_features(sample.toArrow(), corpus_ratios), num_trees, rows_per_tree
    )
    quality_filter = QualityFilter(corpus_ratios, forest)
    scored = passing.withColumn("anomaly_score", quality_filter.anomaly_score())
    return replace(quality_filter, threshold=calibrate_threshold(scored, labels))


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    num_trees: int = NUM_TREES,
    rows_per_tree: int = ROWS_PER_TREE,
) -> DataFrame:
    """Return each document's rule statistics, `anomaly_score` and `kept` flag.

    A document is kept if it passes the fixed rules and its score does not exceed the threshold
    from `fit_quality_filter`.
    """
    with scratch(docs.sparkSession) as materialize:
        statistics = materialize(compute_rule_statistics(docs))
        quality_filter = fit_quality_filter(
            statistics, labels, num_trees, rows_per_tree
        )
        scored = stage(
            statistics.withColumn("anomaly_score", quality_filter.anomaly_score())
        )
    return with_sql_columns(
        scored,
        kept=f"NOT base_failed AND anomaly_score <= {quality_filter.threshold!r}D",
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` keeps, filtering by text rather than by id.

    Statistics are recomputed during the scan, which is cheaper than shuffling the texts for a join.
    """
    with scratch(docs.sparkSession) as materialize:
        quality_filter = fit_quality_filter(
            materialize(compute_rule_statistics(docs)), labels
        )
    return docs.filter(quality_filter.keeps())
