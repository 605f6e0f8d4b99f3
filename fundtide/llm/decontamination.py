"""Detects benchmark contamination in documents using an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from fundtide.frames import aggregate, with_sql_columns, quote_identifier
from fundtide.llm.corpus import (
    TEXT_EXPR,
    TEXT_KEY_EXPR,
    limit_arrow_batch_size,
    repeat_rows,
)
from fundtide.llm.texts import (
    UTF8_CONTINUATION_BYTES,
    DIGITS,
    LETTERS,
    Spans,
    TextBuffer,
    sizes_to_offsets,
    slice_batches,
)
from fundtide.storage import stage

WINDOW_WORDS = 10
# The automaton uses up to 3 KB of memory per benchmark word in every Python worker.
AUTOMATON_WORDS = 100_000

_EXCERPT_WINDOWS = 1000
_SEPARATORS = bytes(byte for byte in range(256) if byte not in LETTERS + DIGITS)
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_PASSAGE_FIELDS = ("first_word", "end_word", "start", "end")
_PASSAGES = pa.list_(pa.struct([(name, pa.int64()) for name in _PASSAGE_FIELDS]))
_SCHEMA = (
    "n_words BIGINT, item_ids ARRAY<STRING>, "
    f"passages ARRAY<STRUCT<{', '.join(f'{name}: BIGINT' for name in _PASSAGE_FIELDS)}>>"
)
_WORDS_COVERED = """aggregate(
    passages,
    struct(0L AS total, 0L AS reach),
    (seen, next) -> struct(
        seen.total + greatest(0L, next.end_word - greatest(next.first_word, seen.reach)) AS total,
        greatest(seen.reach, next.end_word) AS reach),
    seen -> seen.total)"""
# Merge intervals: sort starts and ends separately, then split where a start exceeds the prior end.
_FUSED_PASSAGES = """zip_with(
    filter(by_start, (p, i) -> i = 0 OR p.first_word > get(by_end, i - 1).end_word),
    filter(by_end, (p, i) -> coalesce(get(by_start, i + 1).first_word > p.end_word, true)),
    (head, tail) -> struct(
        head.first_word AS first_word, tail.end_word AS end_word,
        head.start AS start, tail.end AS end))"""


def _build_automaton(
    items: Iterable[tuple[str, str]], window: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each space-padded n-gram to its word count and item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = text.encode().lower().translate(_TO_SPACES).split()
        for start in range(max(1, len(words) - window + 1) if words else 0):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    automaton = ahocorasick.Automaton()
    for words, ids in item_ids_by_ngram.items():
        automaton.add_word(
            b" ".join([b"", *words, b""]).decode("latin-1"), (len(words), ids)
        )
    automaton.make_automaton()
    return automaton


def _find_matches(
    automaton: ahocorasick.Automaton, texts: TextBuffer, words: Spans
) -> list[tuple]:
    """Return (text index, first word, end word, item ids) for each match, sorted by position."""
    keep_mask = ~texts.mask(_SEPARATORS)
    keep_mask[words.end] = True
    normalized = b" " + texts.data[keep_mask].tobytes().translate(_TO_SPACES)
    raw_matches = (
        list(automaton.iter(normalized.decode("latin-1"))) if len(automaton) else []
    )
    space_offsets = sizes_to_offsets(words.end - words.start + 1)
    end_words = np.searchsorted(
        space_offsets, [position for position, _ in raw_matches]
    ).tolist()
    same_text_matches = (
        (words.owner[end - 1], end - size, end, ids)
        for end, (_, (size, ids)) in zip(end_words, raw_matches)
        if words.owner[end - size] == words.owner[end - 1]
    )
    return sorted(same_text_matches, key=itemgetter(1))


def _scan_batch(
    automaton: ahocorasick.Automaton, batch: pa.RecordBatch
) -> pa.RecordBatch:
    texts = TextBuffer(batch["text"], lower=True)
    words = texts.words(_SEPARATORS)
    continuations = np.flatnonzero(texts.mask(UTF8_CONTINUATION_BYTES))
    item_ids = [[]] * len(batch)
    passages = [[]] * len(batch)
    for text_idx, matches in groupby(
        _find_matches(automaton, texts, words), itemgetter(0)
    ):
        intervals, matched_ids = [], set()
        for _, first, end, ids in matches:
            matched_ids |= ids
            if intervals and first <= intervals[-1][1]:
                intervals[-1][1] = max(intervals[-1][1], end)
            else:
                intervals.append([first, end])
        first, end = np.array(intervals).T
        byte_offsets = (texts.bounds[text_idx], words.start[first], words.end[end - 1])
        text_start, start, stop = (
            offset - np.searchsorted(continuations, offset) for offset in byte_offsets
        )
        word_offset = words.offsets[text_idx]
        passages[text_idx] = list(
            zip(
                first - word_offset,
                end - word_offset,
                start - text_start,
                stop - text_start,
            )
        )
        item_ids[text_idx] = sorted(matched_ids)
    return pa.record_batch(
        {
            "n_words": words.counts,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "passages": pa.array(passages, _PASSAGES),
        }
    )


def _build_search_column(items: DataFrame, window: int) -> Column:
    limit_arrow_batch_size(items.sparkSession)
    automaton = _build_automaton(items.select("item_id", "text").collect(), window)
    broadcast_automaton = items.sparkSession.sparkContext.broadcast(automaton)

    @arrow_udf(_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        results = [
            _scan_batch(broadcast_automaton.value, chunk)
            for chunk in slice_batches([pa.record_batch({"text": texts})])
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in results])

    return search(expr(TEXT_EXPR))


def _split_into_excerpts(items: DataFrame, window: int) -> DataFrame:
    """Split each item into overlapping excerpts of bounded size, preserving its set of n-grams."""
    tokenized_df = with_sql_columns(
        items, words=r"regexp_extract_all(text, r'[0-9A-Za-z\P{ASCII}]+', 0)"
    )
    starts_expr = (
        f"sequence(1, greatest(1, size(words) - {window - 1}), {_EXCERPT_WINDOWS})"
    )
    excerpts_expr = f"transform({starts_expr}, at -> slice(words, at, {_EXCERPT_WINDOWS + window - 1}))"
    excerpts_df = tokenized_df.selectExpr("item_id", f"explode({excerpts_expr}) AS run")
    return excerpts_df.selectExpr(
        "item_id", "array_join(run, ' ') AS text", "size(run) AS n_words"
    )


def _iter_search_columns(
    benchmark: DataFrame, text_columns: Sequence[str], window: int, automaton_words: int
) -> Iterator[Column]:
    """Yield one column per benchmark shard, holding that shard's matches in each row's text."""
    fields = ", ".join(f"string({quote_identifier(name)})" for name in text_columns)
    items = benchmark.selectExpr("item_id", f"explode(array({fields})) AS text")
    items = items.selectExpr(
        "coalesce(string(item_id), '') AS item_id", f"{TEXT_EXPR} AS text"
    )
    items = _split_into_excerpts(items, window).distinct()
    (total_words,) = items.selectExpr("sum(n_words)").first()
    num_shards = max(1, math.ceil((total_words or 0) / automaton_words))
    for shard in range(num_shards):
        yield _build_search_column(
            items.filter(f"pmod(xxhash64(item_id, text), {num_shards}) = {shard}"),
            window,
        )


def _merge_search_results(shard_results: Sequence[DataFrame]) -> DataFrame:
    """Combine the results of all shards, merging overlapping or adjacent passages."""
    passages_expr = "flatten(collect_set(passages))"
    grouped_df = aggregate(
        reduce(DataFrame.union, shard_results),
        ["doc_id", "text_key", "n_words"],
        item_ids="sort_array(array_distinct(flatten(collect_set(item_ids))))",
        by_start=f"sort_array({passages_expr})",
        by_end=f"sort_array(transform({passages_expr}, p -> (p.end_word AS end_word, p.end AS end)))",
        copies=f"count(*) DIV {len(shard_results)}",
    )
    merged_df = with_sql_columns(grouped_df, passages=_FUSED_PASSAGES).drop(
        "by_start", "by_end"
    )
    return repeat_rows(merged_df, "copies")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Find the passages of each document that match a benchmark item.

    The result has each document's word count (`n_words`), its matching `passages`, their benchmark
    `item_ids` and the number of matched words (`n_hit`). Each passage has word offsets
    (`first_word`, `end_word`) and code point offsets into the original text (`start`, `end`).

    `benchmark` must have `item_id` and `text_columns`, such as a question and an answer. Words are
    sequences of letters, digits and non-ASCII characters, compared case-insensitively for A-Z. A
    match is any `window` consecutive words of an item's text, or the whole text if it is shorter.
    Null texts and texts without words never match. A null `item_id` is treated as an empty string.

    A single automaton scans each text once, without a shuffle. The benchmark's words are counted
    first: if they exceed `automaton_words`, it is split into shards of about that size, each with
    its own scan. A single long item can also span shards. Sharding does not affect the result.
    """
    key_columns = [
        expr("bigint(doc_id) AS doc_id"),
        expr(f"{TEXT_KEY_EXPR} AS text_key"),
    ]
    shard_results = [
        docs.select(*key_columns, search_column.alias("found")).select(
            "doc_id", "text_key", "found.*"
        )
        for search_column in _iter_search_columns(
            benchmark, text_columns, window, automaton_words
        )
    ]
    matches_df = (
        shard_results[0]
        if len(shard_results) == 1
        else _merge_search_results(shard_results)
    )
    return with_sql_columns(matches_df.drop("text_key"), n_hit=_WORDS_COVERED)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_words: int = AUTOMATON_WORDS,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` would flag, filtering during the scan."""
    for shard, search_column in enumerate(
        _iter_search_columns(benchmark, text_columns, window, automaton_words)
    ):
        # Materialize between shards so that a worker holds only one automaton in memory at a time.
        docs = (stage(docs) if shard else docs).filter(
            F.size(search_column["passages"]) == 0
        )
    return docs
