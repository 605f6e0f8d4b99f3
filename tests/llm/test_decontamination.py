import hashlib
import re
from collections import defaultdict

import pytest

from fundtide.llm import decontamination, queries
from fundtide.llm.decontamination import drop_contaminated, find_contamination
from tests.building import table
from tests.comparing import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents,
    generate_text,
    read_parquet_rows,
)

QUESTION = "Which of the twelve rivers runs north through the old valley town"
BENCHMARK_ITEMS = [
    (9, QUESTION),
    (10, QUESTION),
    (2, "Blue moon"),
    (3, None),
    (4, "?!"),
    (None, "é ha ha"),
]


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_decontamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(1, len(words) - 9) if words else 0):
            ngram_index[tuple(words[start : start + 10])].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def make_benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, "item_id BIGINT, text STRING", items)


@pytest.mark.parametrize("automaton_words", [1000, 10])
def test_edge_cases_with_single_or_multiple_automata(spark, automaton_words):
    rows = [
        *EDGE_CASE_ROWS,
        (1, QUESTION.upper().replace(" ", " -\n")),
        (2, "ends in blue"),
        (3, "moon starts this one"),
        (4, "trueblue moon, blue moons"),
        (5, "é ha ha é ha ha ha; blue_moon"),
        (5, "é ha ha é ha ha ha; blue_moon"),
        (6, " ".join(QUESTION.split()[:9])),
        (7, f"{generate_text(7, 40_000)} {QUESTION} blue moon"),
    ]
    docs = make_documents(spark, rows)
    actual = find_contamination(
        docs, make_benchmark(spark), automaton_words=automaton_words
    )
    assert_rows_equal(
        actual.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_decontamination(rows, BENCHMARK_ITEMS),
    )


def test_long_item_is_split_across_automata_without_losing_ngrams(spark, monkeypatch):
    automaton_sizes = []
    original_build = decontamination._build_automaton

    def build_and_record_size(items, window):
        automaton = original_build(items, window)
        automaton_sizes.append(len(automaton))
        return automaton

    monkeypatch.setattr(decontamination, "_build_automaton", build_and_record_size)
    words = [f"Wö😀{i}" for i in range(12_010)]
    items = [(1, ", ".join(words))]
    starts = [*range(985, 1005), *range(11_990, 12_005)]
    rows = [
        (-1, " ".join(words)),
        *((start, " ".join(words[start : start + 10])) for start in starts),
    ]
    docs = make_documents(spark, rows)
    actual = find_contamination(
        docs, make_benchmark(spark, items), automaton_words=3000
    )
    assert_rows_equal(
        actual.select("doc_id", "n_words", "n_hit", "item_ids"),
        reference_decontamination(rows, items),
    )
    assert sum(automaton_sizes) == 12_001 and max(automaton_sizes) <= 6000


def test_passages_are_independent_of_automaton_count(spark):
    words = [f"wö{i}" for i in range(80)]
    overlapping = [(0, 12), (5, 17), (9, 21)]
    adjacent = [(21, 31), (31, 33)]
    nested = [(2, 4)]
    ranges = [*overlapping, *adjacent, *nested, (34, 44), (36, 38), (60, 70)]
    items = make_benchmark(
        spark, [(n, " ".join(words[a:b])) for n, (a, b) in enumerate(ranges)]
    )
    docs = make_documents(spark, [*EDGE_CASE_ROWS, *[(1, ", ".join(words))] * 2])
    single_df, multi_df = (
        find_contamination(docs, items, automaton_words=size) for size in (1000, 20)
    )
    actual = multi_df.collect()
    spans = [
        [(p.first_word, p.end_word) for p in row.passages]
        for row in actual
        if row.n_hit
    ]
    assert spans == [[(0, 33), (34, 44), (60, 70)]] * 2
    assert sorted(map(repr, actual)) == sorted(map(repr, single_df.collect()))


def test_question_and_answer_passage_offsets_index_original_text(spark):
    items = table(
        spark, "item_id STRING, q STRING, a STRING", [("x", QUESTION, "The Ørn river")]
    )
    text = f"😀 Ünï ... {QUESTION}?? ñ ñ \t THE  Ørn--River!"
    docs = make_documents(spark, [(0, "çç ü"), (1, text)]).coalesce(1)
    (row,) = find_contamination(docs, items, ["q", "a"]).filter("n_hit > 0").collect()
    assert [text[p.start : p.end] for p in row.passages] == [
        QUESTION,
        "THE  Ørn--River",
    ]


@pytest.mark.parametrize("automaton_words", [1000, 10])
def test_drops_only_contaminated_documents(spark, automaton_words):
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, f"So: {QUESTION}?"), (None, "once in a blue moon")]
    )
    clean_df = drop_contaminated(
        docs, make_benchmark(spark), automaton_words=automaton_words
    )
    assert_rows_equal(clean_df, make_documents(spark, EDGE_CASE_ROWS))


def test_empty_inputs(spark):
    assert (
        find_contamination(make_documents(spark, []), make_benchmark(spark)).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents(spark, [(1, QUESTION)]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_benchmark_contamination_query_matches_reference(spark, data_dir):
    rows = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    items = read_parquet_rows(data_dir, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in reference_decontamination(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, data_dir).drop("spans"), expected
    )
