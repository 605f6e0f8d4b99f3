import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from fundtide.llm import crf, queries
from fundtide.llm.quality_classifier import fit_quality_model, score_quality
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
)


def generate_corrupted_text(seed, words=120):
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, words).upper().replace(" ", "### ")


def make_labels(spark, rows):
    return table(spark, "doc_id BIGINT, quality INT, text STRING", rows)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n) if n % 3 else generate_corrupted_text(n))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (-1, 0),
    ]
    return fit_quality_model(
        make_documents(spark, [*rows, *EDGE_CASE_ROWS]), make_labels(spark, labels)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 8, 10, 11, 16])
    emissions = rng.normal(0, 3, 16)
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_z = 0
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)))
        weights = np.exp(
            paths @ emissions[start:end]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        path_probs = weights / weights.sum()
        marginals += list(path_probs @ paths)
        np.add.at(transition_counts, (paths[:, :-1], paths[:, 1:]), path_probs[:, None])
        log_z += np.log(weights.sum())
    results = crf.forward_backward(emissions, transitions, offsets)
    for actual, expected in zip(results, (marginals, transition_counts, log_z)):
        np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_crf_outperforms_pointwise_threshold_on_noisy_features():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(2, size=400), 10)
    features = (labels + rng.normal(size=4000))[:, None]
    offsets = np.arange(0, 2001, 50)
    crf_model = crf.fit_crf(features[:2000], labels[:2000], offsets)
    accuracy = np.mean(
        (crf_model.marginals(features[2000:], offsets) > 0.5) == labels[2000:]
    )
    assert accuracy > 0.85 > 0.75 > np.mean((features[:, 0] > 0.5) == labels)


def test_mixed_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    clean = generate_text(500, 600)
    corrupted = generate_corrupted_text(501, 200)
    (row,) = score_quality(
        make_documents(spark, [(1, f"{clean}\n{corrupted}")]), model
    ).collect()
    line_lengths = [len(line) + 1 for line in f"{clean}\n{corrupted}".split("\n")]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=line_lengths))
    assert row.score == pytest.approx(len(clean) / len(clean + corrupted), abs=0.08)
    assert row.line_scores[0] > 0.9 and row.line_scores[-1] < 0.1


def test_edge_case_scores_depend_only_on_text(spark, model):
    scores = (
        score_quality(make_documents(spark, EDGE_CASE_ROWS), model)
        .select("doc_id", "score")
        .collect()
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[-5] == pytest.approx(dict(scores)[-6])
    reordered = score_quality(
        make_documents(spark, EDGE_CASE_ROWS[::-1]).coalesce(1), model
    )
    assert_rows_equal(reordered.drop("line_scores"), scores)


def test_empty_inputs(spark):
    untrained_model = fit_quality_model(
        make_documents(spark, []), make_labels(spark, [])
    )
    assert score_quality(make_documents(spark, []), untrained_model).collect() == []
    assert (
        score_quality(make_documents(spark, [(1, generate_text(1))]), untrained_model)
        .first()
        .score
        == 0.5
    )


def test_quality_scores_query_is_accurate_on_held_out_documents(spark, large_data_dir):
    labels = dict(read_parquet_rows(large_data_dir, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, large_data_dir).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows
    )
    assert all(r.predicted == (r.score >= 0.7) for r in rows)
    for label in (0, 1):
        predictions = [
            r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
