from collections import Counter

import numpy as np

from fundtide.llm import queries
from fundtide.llm.corpus import read_corpus
from fundtide.llm.isolation_forest import IsolationForest
from fundtide.llm.quality_rules import (
    calibrate_threshold,
    drop_low_quality,
    fit_quality_filter,
    evaluate_quality,
    compute_rule_statistics,
)
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    generate_text,
    read_parquet_rows,
    split_words,
)

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_labels(spark, rows):
    return table(spark, "doc_id BIGINT, quality INT, n_words INT", rows)


def test_isolation_forest_scores_outliers_highest():
    inliers = np.random.default_rng(0).normal(size=(500, 3))
    points = np.vstack([inliers, [[12, 0, 0], [0, -15, 0]]])
    scores = IsolationForest(points, 100, 256).scores(points)
    assert scores[-2:].min() > max(0.65, scores[:-2].max()) and np.median(scores) < 0.5
    np.testing.assert_allclose(
        IsolationForest(np.ones((9, 3)), 5, 8).scores(inliers), 0.5
    )


def test_calibrated_threshold_minimises_misclassifications(spark):
    scores = [0.3, 0.4, 0.45, 0.5, 0.5, 0.7, 0.8]
    scored = table(spark, "doc_id BIGINT, anomaly_score DOUBLE", enumerate(scores))
    assert (
        calibrate_threshold(
            scored, make_labels(spark, enumerate([1, 0, 1, 1, 1, 0, None]))
        )
        == 0.6
    )
    assert calibrate_threshold(scored, make_labels(spark, [(0, 1)])) == 1


def test_edge_cases_without_labels_use_base_rules(spark):
    distinct_words = [f"w{n}" for n in range(45)]
    rows = [*EDGE_CASE_ROWS, (1, "a " * 6), (2, "a|b\n \na|b\n \nA|b\na|b\r\n" * 4)]
    rows += [
        (3, " ".join(distinct_words + distinct_words[:5])),
        (4, " ".join(distinct_words[:44] + distinct_words[:5])),
    ]
    actual = evaluate_quality(make_documents(spark, rows), make_labels(spark, []))
    expected = [
        (n, *reference_quality_metrics(text), not reference_quality_metrics(text)[-1])
        for n, text in rows
    ]
    assert_rows_equal(actual.select("doc_id", *BASE_COLUMNS, "kept"), expected)


def test_drops_unlabelled_corrupted_documents_and_keeps_clean_ones(spark):
    clean = [(n, generate_text(n, 40 + n)) for n in range(200)]
    # Deliberately corrupted text, used as low-quality examples.
    corrupted = [
        (n, generate_text(n).replace(" ", " | " if n % 2 else "$$$ "))
        for n in range(200, 216)
    ]
    labels = make_labels(spark, [(n, int(n < 200)) for n in range(0, 216, 3)])
    assert_rows_equal(
        drop_low_quality(make_documents(spark, clean + corrupted), labels),
        make_documents(spark, clean),
    )


def test_keeps_clean_row_sharing_id_with_low_quality_row(spark):
    clean = [(1, generate_text(1)), (1, generate_text(1)), (None, generate_text(2))]
    docs = make_documents(spark, [*clean, (1, "too short"), (None, None)])
    assert_rows_equal(
        drop_low_quality(docs, make_labels(spark, [])), make_documents(spark, clean)
    )


def test_drop_low_quality_matches_evaluate_quality_without_shuffle(spark, data_dir):
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    filtered_df = drop_low_quality(docs, labels)
    assert_rows_equal(
        filtered_df.select("doc_id"),
        evaluate_quality(docs, labels).filter("kept").select("doc_id"),
    )
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()


def test_fitted_filter_supports_structured_streaming(spark, data_dir, tmp_path):
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels")
    quality_filter = fit_quality_filter(compute_rule_statistics(docs), labels)
    docs.write.parquet(f"{tmp_path}/arriving")
    stream_df = spark.readStream.schema(docs.schema).parquet(f"{tmp_path}/arriving")
    writer = stream_df.filter(quality_filter.keeps()).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/kept", checkpointLocation=f"{tmp_path}/state"
    ).awaitTermination()
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/kept"), drop_low_quality(docs, labels)
    )


def test_empty_input(spark):
    assert (
        drop_low_quality(make_documents(spark, []), make_labels(spark, [])).collect()
        == []
    )
    assert (
        evaluate_quality(
            make_documents(spark, []), make_labels(spark, [(1, 1)])
        ).collect()
        == []
    )


def test_quality_verdicts_query_matches_reference_and_labels(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir)
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        actual.select("doc_id", *BASE_COLUMNS),
        [(n, *reference_quality_metrics(text)) for n, text in rows],
    )
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "quality"))
    passing_rows = actual.filter("NOT base_failed").collect()
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean(
                [r.kept == label for r in passing_rows if labels.get(r.doc_id) == label]
            )
            > min_recall
        )
