"""Scores documents using an n-gram model with deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The mixture weights depend on the training counts of the token's contexts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.llm.blocks import BLOCK_BYTES, TextBlocks, lookup_corpus_counts
from fundtide.llm.corpus import select_texts
from fundtide.llm.texts import (
    TextBuffer,
    combine_hashes,
    sizes_to_offsets,
    segment_sums,
)
from fundtide.storage import scratch, stage

ADDITIVE_COUNT = 0.1

_START, _END = np.uint64(1), np.uint64(2)
# Context counts are binned by powers of four: 0, 1, 2-7, 8-31 and so on.
_CLASSES = 33


class _TokenizedBlock:
    """The hashed words of a block's documents, with an end token after each document."""

    def __init__(self, block: pa.RecordBatch):
        texts = TextBuffer(block["text"], lower=True)
        words = texts.words()
        self.hashes = np.insert(texts.hashes(words), words.offsets[1:], _END)
        self.offsets = sizes_to_offsets(words.counts + 1)
        self.owner = np.repeat(np.arange(len(block)), words.counts + 1)
        self.trains = ~block["held_out"].to_numpy(zero_copy_only=False)[self.owner]

    def previous(self, values: np.ndarray, first) -> np.ndarray:
        """Lag `values` by one token, filling in `first` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = first
        return shifted

    def grams(self, size: int) -> np.ndarray:
        """Hash the n-gram of length `size` ending at each token, padding with start tokens."""
        columns = [self.hashes]
        while len(columns) < size:
            columns.append(self.previous(columns[-1], _START))
        return combine_hashes(columns)


def _extract_ngrams(size: int, block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens = _TokenizedBlock(block)
    return tokens.grams(size), tokens.trains


@dataclass(frozen=True)
class _ModelStats:
    """The model's maximum n-gram order, training token count and vocabulary size."""

    order: int
    total: int
    vocabulary: int

    def counts(
        self, tokens: _TokenizedBlock, ngram_counts: pa.Table
    ) -> list[np.ndarray]:
        """Return the training count of the n-gram ending at each token, for each order."""
        return [
            lookup_corpus_counts(
                tokens.grams(size),
                ngram_counts.filter(pc.equal(ngram_counts["size"], size)),
            )
            for size in range(1, self.order + 1)
        ]

    def estimates(
        self, tokens: _TokenizedBlock, counts: list[np.ndarray], total: np.ndarray | int
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's context count bucket and its maximum-likelihood estimate per order.

        Every word is followed by a token, so a context's count equals the count of the (n-1)-gram
        ending at the previous token. The start-of-document count equals the end token count.
        """
        doc_counts = counts[0][tokens.offsets[1:] - 1]
        context_counts = [tokens.previous(count, doc_counts) for count in counts[:-1]]
        bucket = np.zeros(len(tokens.owner), np.int64)
        for context_count in context_counts:
            bit_length = np.frexp(context_count)[1]
            bucket = bucket * _CLASSES + np.minimum(bit_length, bit_length // 2 + 1)
        probs = [
            count / np.maximum(context_count, 1)
            for count, context_count in zip(counts, [total, *context_counts])
        ]
        return bucket, probs

    def deleted_cells(self, block: pa.RecordBatch, ngram_counts: pa.Table) -> pa.Table:
        """Aggregate training tokens by bucket and by the log2 bins of their leave-one-out estimates.

        Each document's tokens are estimated with that document subtracted from the counts.
        """
        tokens = _TokenizedBlock(block)
        counts = self.counts(tokens, ngram_counts)
        for size, count in enumerate(counts, 1):
            doc_ngram_keys = tokens.grams(size) + tokens.owner.astype(np.uint64)
            _, group_indices, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            count -= in_doc_counts[group_indices] * tokens.trains
        remaining_total = self.total - np.diff(tokens.offsets)[tokens.owner]
        cell, probs = self.estimates(tokens, counts, remaining_total)
        for prob in probs:
            cell = cell * 64 + np.where(prob > 0, 2 - np.frexp(prob)[1], 0)
        encoded = pa.array(cell[tokens.trains]).dictionary_encode()
        group_indices = encoded.indices.to_numpy()
        prob_sums = (
            np.bincount(group_indices, prob[tokens.trains]).astype(float)
            for prob in probs
        )
        columns = [encoded.dictionary, np.bincount(group_indices), *prob_sums]
        return pa.table(columns, ["cell", "tokens", *self.share_columns()])

    def share_columns(self) -> list[str]:
        return [f"share_{size}" for size in range(1, self.order + 1)]

    def fit_weights(self, cells: pa.Table) -> np.ndarray:
        """Fit the mixture weights of each bucket. Orders with an unseen context get zero weight."""
        context_bins = np.indices([_CLASSES] * (self.order - 1))
        prior = np.ones((_CLASSES ** (self.order - 1), self.order + 1))
        for size, context_frequency in enumerate([self.total, *context_bins], 1):
            prior[:, size] = np.ravel(context_frequency) > 0
        token_counts = cells["tokens"].to_numpy()
        mean_probs = (
            cells[name].to_numpy() / token_counts for name in self.share_columns()
        )
        estimates = np.column_stack(
            [np.full(len(cells), 1 / (self.vocabulary + 1)), *mean_probs]
        )
        return fit_mixtures(
            cells["cell"].to_numpy() // 64**self.order, estimates, token_counts, prior
        )

    def scores(
        self, weights: np.ndarray, block: pa.RecordBatch, ngram_counts: pa.Table
    ) -> pa.Table:
        tokens = _TokenizedBlock(block)
        counts = self.counts(tokens, ngram_counts)
        bucket, probs = self.estimates(tokens, counts, self.total)
        estimates = [1 / (self.vocabulary + 1), *probs]
        mixture_probs = sum(
            weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
        )
        unigram_probs = (counts[0] + ADDITIVE_COUNT) / (
            self.total + ADDITIVE_COUNT * (self.vocabulary + 1)
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "held_out": block["held_out"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": segment_sums(counts[0] > 0, tokens.offsets),
                "train_tokens": np.full(len(block), self.total),
                "base_score": np.bincount(tokens.owner, np.log10(unigram_probs)),
                "score": np.bincount(tokens.owner, np.log10(mixture_probs)),
            }
        )


def fit_mixtures(
    bucket: np.ndarray,
    estimates: np.ndarray,
    counts: np.ndarray,
    prior: np.ndarray,
    tolerance: float = 1e-7,
) -> np.ndarray:
    """Fit the mixture weights of each bucket using expectation-maximisation (EM).

    Each row of `estimates` holds the per-component probabilities of an event observed `counts`
    times in `bucket`. `prior` holds pseudo-counts by bucket and component. Iteration stops when
    the log-likelihood improves by no more than `tolerance` per event.
    """
    expected_counts, log_likelihood = prior, -np.inf
    while True:
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        joint = weights[bucket] * estimates
        marginal = joint.sum(axis=1)
        prev_log_likelihood = log_likelihood
        log_likelihood = counts @ np.log(marginal) + prior[prior > 0] @ np.log(
            weights[prior > 0]
        )
        if log_likelihood - prev_log_likelihood <= tolerance * counts.sum():
            return weights
        component_counts = (
            np.bincount(bucket, counts * component / marginal, len(prior))
            for component in joint.T
        )
        expected_counts = prior + np.column_stack(list(component_counts))


def score_documents(
    docs: DataFrame,
    held_out: str = "false",
    order: int = 3,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's log10 probability (`score`) under a model trained on the corpus.

    The model counts every n-gram, without pruning, in the rows where the SQL condition `held_out`
    is not true. To score one corpus against another, pass their union and hold out the first. The
    mixture weights are fitted on the training rows only, using leave-one-out estimates.

    Texts are split on ASCII whitespace with A-Z lowercased, and an end token is appended. A null
    or empty text has only the end token, and duplicate rows are counted each time. The result also
    has `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and `base_score`
    (the score under a unigram model with add-0.1 smoothing). Both scores are 0 if there are no
    training rows. N-grams are compared by 64-bit hash.
    """
    if not 1 <= order <= 4:
        raise ValueError(f"order must be from 1 to 4: {order}")
    with scratch(docs.sparkSession) as materialize:
        blocks = TextBlocks(
            select_texts(docs, f"({held_out}) IS TRUE AS held_out"),
            materialize,
            block_bytes,
        )
        counts_by_order = [
            with_sql_columns(
                blocks.tally(partial(_extract_ngrams, size)), size=str(size)
            )
            for size in range(1, order + 1)
        ]
        total, vocab_size = (
            counts_by_order[0].selectExpr("sum(weight)", "sum(distinct_keys)").first()
        )
        model = _ModelStats(order, total or 0, vocab_size or 0)
        ngram_counts = reduce(DataFrame.union, counts_by_order)

        prob_columns = model.share_columns()
        schema = "cell BIGINT, tokens BIGINT, " + ", ".join(
            f"{name} DOUBLE" for name in prob_columns
        )
        cells = blocks.apply(model.deleted_cells, ngram_counts, schema)
        # Safe to collect: the number of cells is polylogarithmic in the corpus size.
        cells = aggregate(
            cells,
            ["cell"],
            **{name: f"sum({name})" for name in ["tokens", *prob_columns]},
        )
        weights = model.fit_weights(materialize(cells).toArrow())

        schema = (
            "doc_id BIGINT, held_out BOOLEAN, n_tokens BIGINT, n_known BIGINT, "
            "train_tokens BIGINT, base_score DOUBLE, score DOUBLE"
        )
        return stage(blocks.apply(partial(model.scores, weights), ngram_counts, schema))
