import math
import zlib
from collections import Counter

import numpy as np
import pytest

from fundtide.llm import language_model, queries
from fundtide.llm.language_model import fit_mixtures, score_documents
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents,
    generate_text,
    read_parquet_rows,
    split_words,
)


def extract_trigrams(text):
    """Return padded word trigrams. Boundary markers contain spaces, so no word collides with them."""
    tokens = ["< s", "< s", *split_words(ascii_lower(text)), "< /s"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def reference_lm_scores(rows, is_held_out, weights):
    train_trigrams = [
        t
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for t in extract_trigrams(text)
    ]
    ngram_counts = Counter(
        trigram[skip:] for trigram in train_trigrams for skip in range(3)
    )
    context_counts = Counter(
        trigram[skip:2] for trigram in train_trigrams for skip in range(3)
    )
    vocab_size = len({trigram[2] for trigram in train_trigrams}) + 1

    def interpolated_probability(trigram):
        estimates = [
            ngram_counts[trigram[skip:]] / max(1, context_counts[trigram[skip:2]])
            for skip in (2, 1, 0)
        ]
        bit_lengths = (context_counts[trigram[skip:2]].bit_length() for skip in (1, 0))
        bigram_bucket, trigram_bucket = (
            min(bits, bits // 2 + 1) for bits in bit_lengths
        )
        return weights.reshape(33, 33, 4)[bigram_bucket, trigram_bucket] @ [
            1 / vocab_size,
            *estimates,
        ]

    for doc_id, text in rows:
        trigrams = extract_trigrams(text)
        counts = [ngram_counts[trigram[2:]] for trigram in trigrams]
        base_score = sum(
            math.log10((count + 0.1) / (len(train_trigrams) + 0.1 * vocab_size))
            for count in counts
        )
        score = sum(
            math.log10(interpolated_probability(trigram)) for trigram in trigrams
        )
        n_in_vocab = sum(count > 0 for count in counts)
        yield doc_id, is_held_out(doc_id), len(trigrams), n_in_vocab, len(
            train_trigrams
        ), base_score, score


@pytest.fixture
def fitted(monkeypatch):
    """Capture the held-out estimates and counts passed to fit_mixtures, and the fitted weights."""
    captured = {}

    def fit_and_capture(bucket, estimates, counts, prior):
        captured.update(estimates=estimates, counts=counts)
        return captured.setdefault(
            "weights", fit_mixtures(bucket, estimates, counts, prior)
        )

    monkeypatch.setattr(language_model, "fit_mixtures", fit_and_capture)
    return captured


def test_expectation_maximisation_recovers_weights_per_bucket():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    weights = [[0.3, 0.7], [0.9, 0.1]]
    counts = 1e6 * (weights @ components).ravel()
    estimates = np.tile(components.T, (2, 1))
    actual = fit_mixtures(np.repeat([0, 1], 3), estimates, counts, np.ones((3, 2)))
    np.testing.assert_allclose(actual, [*weights, [0.5, 0.5]], atol=0.005)


def test_edge_cases_across_multiple_blocks(spark, fitted):
    rows = [*EDGE_CASE_ROWS, *((n, generate_text(n % 25)) for n in range(40))]
    actual = score_documents(
        make_documents(spark, rows), "doc_id >= 20", block_bytes=3000
    )
    expected = reference_lm_scores(
        rows, lambda doc_id: (doc_id or 0) >= 20, fitted["weights"]
    )
    assert_rows_equal(actual, expected)
    np.testing.assert_allclose(fitted["weights"].sum(axis=1), 1)


def test_weights_are_fitted_by_leave_one_out_on_training_documents(spark, fitted):
    score_documents(
        make_documents(spark, [(1, "a b"), (2, "a c"), (3, "b b")]),
        "doc_id = 3",
        order=2,
    )
    token_estimates = np.repeat(fitted["estimates"], fitted["counts"], axis=0)
    unseen_word = (0.2, 0, 0)
    first_word = (0.2, 1 / 3, 1)
    end_marker = (0.2, 1 / 3, 0)
    np.testing.assert_allclose(
        sorted(token_estimates.tolist()),
        sorted([unseen_word, first_word, end_marker] * 2),
    )


def test_empty_training_set(spark):
    assert score_documents(make_documents(spark, [])).collect() == []
    scored = score_documents(make_documents(spark, [(1, "a b")]), "true", order=1)
    assert_rows_equal(scored, [(1, True, 3, 0, 0, 0.0, 0.0)])


def test_language_model_scores_query_matches_reference(spark, data_dir, fitted):
    actual = queries.language_model_scores(spark, data_dir).collect()
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    expected = reference_lm_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 == 0, fitted["weights"]
    )
    assert_rows_equal(actual, expected)
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
