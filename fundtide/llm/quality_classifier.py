"""Scores document quality with a conditional random field that labels each line good or bad."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from fundtide.frames import aggregate
from fundtide.joins import lookup
from fundtide.llm.corpus import select_texts
from fundtide.llm.crf import LinearChainCRF, fit_crf
from fundtide.llm.texts import (
    UPPERCASE,
    UTF8_CONTINUATION_BYTES,
    DIGITS,
    LETTERS,
    SYMBOLS,
    Spans,
    TextBuffer,
    combine_hashes,
    concat_ranges,
    flag_repeated_lines,
    flag_repeated_words,
    slice_batches,
    segment_sums,
)

MAX_TRAINING_DOCS = 10_000
MAX_TRAINING_LINES = 60_000

FEATURES = (
    "log_length",
    "is_blank",
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "punctuation",
    "words_per_character",
    "short_words",
    "letterless_words",
    "stuttered_words",
    "repeated_words",
    "is_repeated",
    "ends_sentence",
)
# Training chains are built by concatenating short runs of lines and splitting at a fixed length.
_RUN_LINES = 4
_CHAIN_LINES = 16


def _compute_base_features(
    texts: TextBuffer, lines: Spans, lengths: np.ndarray
) -> np.ndarray:
    words = texts.words()
    hashes = texts.hashes(words)
    word_offsets = np.searchsorted(words.start, np.append(lines.start, len(texts.raw)))
    n_words = np.diff(word_offsets)

    def char_ratio(charset: bytes) -> np.ndarray:
        return texts.count(charset, lines.start) / (lengths + 10)

    def word_ratio(mask: np.ndarray) -> np.ndarray:
        return segment_sums(mask, word_offsets) / np.maximum(n_words, 1)

    repeats_previous = (np.diff(words.owner, prepend=-1) == 0) & (
        hashes == np.roll(hashes, 1)
    )
    last_byte = np.append(0, texts.data[words.end - 1])[word_offsets[1:]]
    features = {
        "log_length": np.log(np.minimum(lengths, 1000)) / np.log(1000),
        "is_blank": n_words == 0,
        "capitals": char_ratio(UPPERCASE),
        "digits": char_ratio(DIGITS),
        "symbols": char_ratio(SYMBOLS),
        "exclamations": char_ratio(b"!?"),
        "punctuation": char_ratio(b".,;:"),
        "words_per_character": n_words / lengths,
        "short_words": word_ratio(words.end - words.start <= 3),
        "letterless_words": word_ratio(texts.count(LETTERS, words.start) == 0),
        "stuttered_words": word_ratio(repeats_previous),
        "repeated_words": word_ratio(flag_repeated_words(words, hashes, 5)),
        "is_repeated": flag_repeated_lines(texts, lines) & (n_words > 0),
        "ends_sentence": np.isin(last_byte, list(b".!?")) & (n_words > 0),
    }
    return np.column_stack([features[name] for name in FEATURES])


def extract_line_features(column: pa.Array) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return line spans, line lengths (including the newline) and one feature row per line.

    Each row concatenates the `FEATURES` of the current, previous and next lines. At the start or
    end of a text, the current line is used in place of the missing neighbour.
    """
    texts = TextBuffer(column)
    lines = texts.lines()
    lengths = (
        lines.end + 1 - lines.start - texts.count(UTF8_CONTINUATION_BYTES, lines.start)
    )
    features = _compute_base_features(texts, lines, lengths)
    line_index = np.arange(len(lengths))
    prev_index = np.maximum(line_index - 1, lines.offsets[lines.owner])
    next_index = np.minimum(line_index + 1, lines.offsets[lines.owner + 1] - 1)
    return (
        lines,
        lengths,
        np.hstack([features, features[prev_index], features[next_index]]),
    )


def _extract_training_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        lines, _, features = extract_line_features(batch["text"])
        line_number = concat_ranges(0, lines.counts)
        run_hash = combine_hashes(
            [batch["doc_id"].to_numpy()[lines.owner], line_number // _RUN_LINES]
        )
        row_offsets = np.arange(0, features.size + 1, features.shape[1])
        yield pa.record_batch(
            {
                "run": run_hash.view(np.int64),
                "number": line_number,
                "label": batch["label"].take(lines.owner),
                "features": pa.ListArray.from_arrays(
                    row_offsets, features.ravel().astype(np.float32)
                ),
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    max_lines: int = MAX_TRAINING_LINES,
) -> LinearChainCRF:
    """Fit the line-level CRF on document `labels` (`doc_id`, `quality` 0 or 1).

    Each line inherits its document's label. Other label values are ignored, and conflicting labels
    resolve to 0. Runs of lines from different documents are concatenated in random order, so the
    model also sees quality transitions within a chain. Training uses at most `max_docs` labelled
    documents, sampled by hash, and `max_lines` of their lines. Features come only from the text.
    Without labels, the model scores everything 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    doc_labels = aggregate(valid_labels, ["doc_id"], label="int(min(quality))")
    doc_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_docs)
    lines = (
        select_texts(docs)
        .join(lookup(doc_labels), "doc_id")
        .mapInArrow(
            _extract_training_lines,
            "run BIGINT, number BIGINT, label INT, features ARRAY<FLOAT>",
        )
    )
    sample = lines.orderBy("run", "number").limit(max_lines).toArrow()
    features = sample["features"].combine_chunks().flatten().to_numpy().astype(float)
    offsets = np.append(np.arange(0, len(sample), _CHAIN_LINES), len(sample))
    return fit_crf(
        features.reshape(-1, 3 * len(FEATURES)), sample["label"].to_numpy(), offsets
    )


def score_quality(docs: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return each document's `line_scores` (the probability that each line is good) and `score`.

    `score` is the length-weighted mean of the line scores. Null or empty text is one blank line.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            lines, lengths, features = extract_line_features(batch["text"])
            probabilities = model.marginals(features, lines.offsets).clip(0, 1)
            doc_scores = np.bincount(
                lines.owner, probabilities * lengths
            ) / np.bincount(lines.owner, lengths)
            line_scores = pa.ListArray.from_arrays(
                lines.offsets, probabilities.astype(np.float32)
            )
            yield pa.record_batch(
                dict(doc_id=batch["doc_id"], score=doc_scores, line_scores=line_scores)
            )

    return select_texts(docs).mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE, line_scores ARRAY<FLOAT>"
    )
