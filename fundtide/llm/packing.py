"""Packs tokenised documents into training sequences by Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import bisect
import heapq
import math
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, get_parallelism, with_sql_columns
from fundtide.joins import lookup
from fundtide.llm.corpus import select_texts
from fundtide.llm.texts import sizes_to_offsets, concat_ranges, release_memory
from fundtide.llm.tokenizing import Encoder
from fundtide.storage import checkpoint_with_metrics

SEQUENCE_TOKENS = 4096
POOL_BYTES = 4 << 20
# Limits the amount of data each task sorts and the size of its word cache.
POOLS_PER_TASK = 20

_PIECES_SCHEMA = (
    "doc_id BIGINT, start BIGINT, length BIGINT, doc_tokens BIGINT, sequence_id BIGINT, "
    "offset BIGINT, ids BINARY"
)


def karmarkar_karp_partition(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into `num_windows` balanced windows and return `(load, items)` for each.

    Each item starts as its own partial partition. The two partitions with the largest load spread
    are merged, pairing the fullest window of one with the emptiest of the other, until one remains.
    A partition is a heap of its non-empty windows, so merge cost scales with the smaller partition.
    """
    queue = [(-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tiebreaker, max_load, windows = heapq.heappop(queue)
        _, _, other_max_load, other_windows = heapq.heappop(queue)
        if len(other_windows) > len(windows):
            windows, other_windows = other_windows, windows
        # The fullest windows on each side pair with empty ones, so only the rest need merging.
        num_merges = max(0, len(windows) + len(other_windows) - num_windows)
        emptiest = [heapq.heappop(windows) for _ in range(num_merges)]
        max_load = max(max_load, other_max_load)
        for load, items in sorted(other_windows):
            if emptiest:
                paired_load, paired_items = emptiest.pop()
                paired_items += items
                load, items = load + paired_load, paired_items
                max_load = max(max_load, load)
            heapq.heappush(windows, (load, items))
        min_load = windows[0][0] if len(windows) == num_windows else 0
        heapq.heappush(queue, (min_load - max_load, tiebreaker, max_load, windows))
    return queue[0][3] if queue else []


def _rebalance_windows(
    windows: list[tuple[int, list[int]]], sizes: Sequence[int], capacity: int
) -> bool:
    """Rebalance the fullest window against another, in place, until all fit within `capacity`.

    Return False if no other window can reduce its load.
    """
    windows.sort()
    while windows and windows[-1][0] > capacity:
        load, items = windows.pop()
        for index, (_, other_items) in enumerate(
            windows[: bisect.bisect(windows, (capacity,))]
        ):
            combined_items = items + other_items
            pair = karmarkar_karp_partition([sizes[item] for item in combined_items], 2)
            if max(pair)[0] < load:
                break
        else:
            return False
        del windows[index]
        for load, members in pair:
            bisect.insort(
                windows, (load, [combined_items[member] for member in members])
            )
    return True


def pack_windows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Return each window's items, using as few windows as differencing can fit within `capacity`.

    The window count starts at a lower bound and grows in doubling steps until no window overflows.
    A binary search over the last step then finds the first count that fits.
    """

    def try_pack(num_windows: int) -> list[list[int]] | None:
        windows = karmarkar_karp_partition(sizes.tolist(), num_windows)
        fits = _rebalance_windows(windows, sizes.tolist(), capacity)
        return [items for _, items in windows] if fits else None

    num_windows = max(
        math.ceil(sizes.sum() / capacity), int((2 * sizes > capacity).sum())
    )
    max_infeasible, step = num_windows - 1, 1
    while (windows := try_pack(num_windows)) is None:
        max_infeasible, num_windows, step = num_windows, num_windows + step, 2 * step
    while num_windows - max_infeasible > 1:
        mid = (max_infeasible + num_windows) // 2
        if (candidate := try_pack(mid)) is None:
            max_infeasible = mid
        else:
            num_windows, windows = mid, candidate
    return windows


def _assign_pools(texts: DataFrame, pool_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with their `pool` and number of `copies` in it, plus the number of pools.

    Duplicate rows hash to the same pool. Hot keys whose duplicates would overflow a pool are
    counted before the shuffle and then distributed round-robin across all pools.
    """
    keyed = with_sql_columns(texts, key="xxhash64(doc_id, text)")
    key_stats = aggregate(
        keyed, ["key"], copies="count(*)", size="sum(octet_length(text) + 100)"
    )
    key_stats = with_sql_columns(
        key_stats, key=f"if(copies > 1 AND size > {pool_bytes}, key, NULL)"
    )
    key_sizes, total_bytes, num_hot_keys = checkpoint_with_metrics(
        aggregate(key_stats, ["key"], size="sum(size)"),
        "coalesce(sum(size), 1)",
        "count(key)",
    )
    num_pools = math.ceil(total_bytes / pool_bytes)
    rows = with_sql_columns(keyed, turn="0L", copies="1L")
    if num_hot_keys:
        hot_keys = lookup(key_sizes.select("key").dropna())
        hot_counts = aggregate(
            keyed.join(hot_keys, "key", "left_semi"), keyed.columns, total="count(*)"
        )
        salted = hot_counts.selectExpr(
            "*", f"explode(sequence(0L, least(total, {num_pools}) - 1)) AS turn"
        )
        hot_rows = with_sql_columns(
            salted, copies=f"(total - turn - 1) DIV {num_pools} + 1"
        ).drop("total")
        rows = rows.join(hot_keys, "key", "left_anti").unionByName(hot_rows)
    pool_expr = f"int((pmod(key, {num_pools}) + turn) % {num_pools}) AS pool"
    return rows.selectExpr("doc_id", "text", "copies", pool_expr), num_pools


def _pack_pool(
    pool: pa.Table, encoder: Encoder, eos_id: int, capacity: int
) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    pool = pool.take(np.repeat(np.arange(len(pool)), pool["copies"].to_numpy()))
    ids, doc_offsets = encoder.encode(pool["text"].combine_chunks())
    ids = np.insert(ids, doc_offsets[1:], eos_id).astype("<u4", copy=False)
    doc_tokens = np.diff(doc_offsets) + 1

    piece_counts = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(pool)), piece_counts)
    start = concat_ranges(0, piece_counts) * capacity
    length = np.minimum(capacity, doc_tokens[doc_index] - start)

    partial_pieces = np.flatnonzero(length < capacity)
    windows = [*np.flatnonzero(length == capacity)[:, None]]
    windows += [
        partial_pieces[sorted(items)]
        for items in pack_windows(length[partial_pieces], capacity)
    ]
    sequence_index = np.empty_like(length)
    offset = np.empty_like(length)
    for index, members in enumerate(windows):
        sequence_index[members], offset[members] = (
            index,
            sizes_to_offsets(length[members])[:-1],
        )

    buffers = [None, pa.py_buffer(4 * sizes_to_offsets(length)), pa.py_buffer(ids)]
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": (pool["pool"][0].as_py() << 32) + sequence_index,
            "offset": offset,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(length), buffers).cast(
                pa.binary()
            ),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    by_word: bool = False,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise documents and pack their pieces into sequences of at most `capacity` tokens.

    Each document is encoded as its token ids followed by `eos_id`. Null or empty text yields only
    `eos_id`, and duplicate rows are packed separately. Only documents longer than a sequence are
    split, at multiples of `capacity`. Each output row is a piece with its `doc_id`, `start` within
    `doc_tokens`, `length`, `ids` (little-endian uint32), `sequence_id` and `offset`.

    Documents are hash-partitioned into pools of about `pool_bytes` of text, which spreads out any
    source or group of duplicates, and each pool is packed independently. Ties are broken by id, so
    the result does not depend on input order or partitioning. Sequence ids are unique but not
    consecutive. `tokenizer_file` is read on the driver; see `Encoder` for `by_word`.
    """
    if capacity < 1:
        raise ValueError(f"capacity must be positive: {capacity}")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    pooled, num_pools = _assign_pools(select_texts(docs), pool_bytes)
    num_waves = math.ceil(num_pools / POOLS_PER_TASK / get_parallelism(docs))
    encoder_cache = []

    def pack(pool: pa.Table) -> pa.Table:
        # Reuse one encoder per task so that all its pools share the word cache.
        if not encoder_cache:
            encoder_cache.append(Encoder(tokenizer_json, by_word))
        release_memory()
        return _pack_pool(pool, encoder_cache[0], eos_id, capacity)

    partitioned = pooled.repartitionById(
        min(num_pools, num_waves * get_parallelism(docs)), "pool"
    )
    return partitioned.groupBy("pool").applyInArrow(pack, _PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return each sequence's `ids`, padded to `capacity`, with its pieces' `doc_ids` and `lengths`.

    Training needs the lengths to mask attention across document boundaries.
    """
    parts_expr = "sort_array(collect_list(struct(offset, doc_id, length, ids)))"
    concat_expr = "aggregate(parts.ids, X'', (head, ids) -> concat(head, ids))"
    return aggregate(pieces, ["sequence_id"], parts=parts_expr).selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.length AS lengths",
        f"rpad({concat_expr}, {4 * capacity}, X'{pad_id.to_bytes(4, 'little').hex()}') AS ids",
    )
