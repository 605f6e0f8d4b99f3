import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fundtide.llm import metric_space, queries
from fundtide.llm.jaccard_join import drop_near_duplicates, jaccard_join
from fundtide.llm.shingles import ShingleSimilarity
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents,
    mutate_text,
    generate_text,
    read_parquet_rows,
    split_words,
)


def build_shingles(text, size):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def linked_pairs(sets, threshold_percent):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_percent * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap):
                yield i, j


def reference_jaccard_join(rows, similarity):
    ids = [row[0] for row in rows]
    sets = [build_shingles(row[1], similarity.words) for row in rows]
    pairs = [
        p
        for p in linked_pairs(sets, similarity.percent)
        if None not in (ids[i] for i in p)
    ]
    component_ids = list(ids)
    while any(component_ids[i] != component_ids[j] for i, j in pairs):
        for i, j in pairs:
            component_ids[i] = component_ids[j] = min(
                component_ids[i], component_ids[j]
            )
    degrees = np.bincount(np.array(pairs, int).ravel(), minlength=len(rows)).tolist()
    return list(zip(ids, map(len, sets), component_ids, degrees))


def make_near_duplicates():
    """Build copies at varying edit distances, a sliding-window chain and texts sharing only a prefix."""
    texts = [mutate_text(generate_text(n % 3, 200), n, n // 3 % 8) for n in range(90)]
    texts += [
        " ".join(generate_text(50, 500).split()[n : n + 100]) for n in range(0, 360, 4)
    ]
    texts += [
        f"{generate_text(60, 60)} {generate_text(100 + n, 2 + 3 * n)}"
        for n in range(30)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [50, 80, 90, 100])
def test_similar_sets_always_share_a_selected_signature(percent):
    rng = random.Random(percent)
    similarity = ShingleSimilarity(1, percent)
    sets = [
        set(rng.sample(range(n + n // 8), n)) for n in range(1, 130) for _ in range(4)
    ]
    texts = pa.array(" ".join(map(str, members)) for members in sets)
    signatures = similarity.signatures(*similarity.sets(texts))
    _, inverse, counts = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    set_indices, keys = signatures.rarest_shared(counts[inverse])
    selected_keys = [set(keys[set_indices == index]) for index in range(len(sets))]
    pairs = list(linked_pairs(sets, percent))
    assert pairs and all(selected_keys[i] & selected_keys[j] for i, j in pairs)


def test_pivot_pruning_finds_each_pair_once_with_fewer_comparisons(monkeypatch):
    texts = [text for _, text in make_near_duplicates()]
    shingles, offsets = ShingleSimilarity(3, 90).sets(pa.array(texts))
    original_compare = metric_space.SetBlock.compare
    comparison_counts = []

    def compare_and_count(block, other):
        comparison_counts.append(len(block.sizes) * len(other.sizes))
        return original_compare(block, other)

    monkeypatch.setattr(metric_space.SetBlock, "compare", compare_and_count)
    all_indices = np.arange(len(texts))
    batches = metric_space.find_similar_pairs(
        np.split(shingles, offsets[1:-1]), all_indices, all_indices, 90
    )
    actual = sorted((i, j) for batch in batches for i, j in zip(*batch) if i < j)
    assert actual == list(linked_pairs([build_shingles(text, 3) for text in texts], 90))
    assert sum(comparison_counts) < len(texts) ** 2 / 2


@pytest.mark.parametrize(
    "similarity, region_load, from_neighbourhoods",
    [
        (ShingleSimilarity(5, 80), 15_000, True),
        (ShingleSimilarity(3, 90), 25_000, False),
    ],
)
def test_handles_regions_too_large_for_one_task(
    spark, similarity, region_load, from_neighbourhoods
):
    rows = make_near_duplicates()
    actual = jaccard_join(
        make_documents(spark, rows), similarity, region_load, from_neighbourhoods
    )
    assert_rows_equal(actual, reference_jaccard_join(rows, similarity))


def test_edge_cases_and_threshold_boundary(spark, many_partitions):
    words = [f"w{n}" for n in range(12)]
    rows = [
        *EDGE_CASE_ROWS,
        (None, "one"),
        (1, "ONE "),
        (2, "a b"),
        (3, "b a"),
        (4, "É"),
        (5, "é"),
    ]
    rows += [(size, " ".join(words[:size])) for size in (10, 11, 12)]
    rows.append((20, mutate_text(generate_text(1008, 60_000), 1, 500)))
    actual = jaccard_join(
        make_documents(spark, rows), ShingleSimilarity(3, 90)
    ).collect()
    assert_rows_equal(actual, reference_jaccard_join(rows, ShingleSimilarity(3, 90)))
    assert {(10, 8, 10, 0), (12, 10, 11, 1)} <= set(actual)


def test_deduplication_keeps_one_document_per_component(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1)),
        (2, mutate_text(generate_text(1), 2, 1)),
        (3, mutate_text(generate_text(1), 3, 30)),
    ]
    expected = list(dict.fromkeys(row for row in rows if row[0] not in (-5, 2)))
    assert_rows_equal(
        drop_near_duplicates(make_documents(spark, [*rows, rows[-1]])),
        make_documents(spark, expected),
    )


def test_empty_input(spark):
    assert jaccard_join(make_documents(spark, [])).collect() == []


def test_similar_documents_query_matches_reference(spark, data_dir):
    expected = reference_jaccard_join(
        read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        ShingleSimilarity(3, 90),
    )
    assert_rows_equal(queries.similar_documents(spark, data_dir), expected)
