"""Corpus-wide counts of hashed keys, such as n-grams, joined back to the documents.

Grouping one row per occurrence and joining back would shuffle many times the corpus size and skew
all occurrences of a common word onto one task. Instead, each block of documents sends its distinct
keys and partial counts to hash buckets, and receives only the totals, in the same key order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundtide.frames import with_sql_columns
from fundtide.llm.texts import sizes_to_offsets, slice_batches
from fundtide.storage import Materializer

BLOCK_BYTES = 4 << 20

_COUNTS_SCHEMA = "counts BINARY, large_counts BINARY"


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of `values` as binary, which Spark transfers far faster than arrays."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.ChunkedArray, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `to_binary` into its values and offsets."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return values, sizes_to_offsets(
        pc.binary_length(column).to_numpy() // values.itemsize
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each segment as `_COUNTS_SCHEMA`: one byte per count, plus an int64 if it is >= 255."""
    large_indices = np.flatnonzero(counts >= 255)
    return {
        "counts": to_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        "large_counts": to_binary(
            counts[large_indices].astype(np.int64),
            np.searchsorted(large_indices, offsets),
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary(table["counts"], np.uint8)[0].astype(np.int64)
    counts[counts == 255] = from_binary(table["large_counts"], np.int64)[0]
    return counts


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _sum_key_counts(requests: pa.Table) -> pa.Table:
    keys, offsets = from_binary(requests["keys"], np.uint64)
    _, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, _unpack_counts(requests)).astype(np.int64)
    is_first_row = np.arange(len(requests)) == 0
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            **_pack_counts(totals[inverse], offsets),
            "weight": is_first_row * totals.sum(),
            "distinct_keys": is_first_row * np.count_nonzero(totals),
        }
    )


def lookup_corpus_counts(keys: np.ndarray, totals: pa.Table) -> np.ndarray:
    """Return the corpus total for each of a block's `keys`, given its `TextBlocks.tally` rows."""
    return _unpack_counts(totals.sort_by("bucket"))[
        np.unique(keys, return_inverse=True)[1]
    ]


class TextBlocks:
    """Rows with a `text` column, materialized as compressed blocks that are stable across passes."""

    def __init__(
        self,
        texts_df: DataFrame,
        materialize: Materializer,
        block_bytes: int = BLOCK_BYTES,
    ):
        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in slice_batches(batches, block_bytes):
                yield pa.record_batch({"payload": [_serialize_batch(block)]})

        self._store = materialize
        payloads_df = texts_df.mapInArrow(serialize_blocks, "payload BINARY")
        self._rows = materialize(
            with_sql_columns(payloads_df, block="monotonically_increasing_id()")
        )
        self._count = self._rows.count()

    def tally(self, extract_keys: Callable[[pa.RecordBatch], tuple]) -> DataFrame:
        """Sum weights by key across the corpus.

        `extract_keys` returns a block's 64-bit hashes and their weights (None to count each once).
        There are as many buckets as blocks, so a bucket is about the size of a block. Summed over
        the result, `weight` is the total weight and `distinct_keys` is the number of keys with
        nonzero weight.
        """
        num_buckets = np.uint64(self._count)

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, payload in zip(batch["block"], batch["payload"]):
                    keys, weights = extract_keys(_deserialize_batch(payload))
                    keys, inverse = np.unique(keys, return_inverse=True)
                    bucket_ids = (
                        (keys >> np.uint64(32)) * num_buckets >> np.uint64(32)
                    ).astype(np.int64)
                    bucket_starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
                    offsets = np.append(bucket_starts, len(keys))
                    yield pa.record_batch(
                        {
                            "block": pa.repeat(block_id, len(bucket_starts)),
                            "bucket": bucket_ids[bucket_starts],
                            "keys": to_binary(keys, offsets),
                            **_pack_counts(np.bincount(inverse, weights), offsets),
                        }
                    )

        id_schema = "block BIGINT, bucket BIGINT"
        partial_counts_df = self._rows.mapInArrow(
            emit_partial_counts, f"{id_schema}, keys BINARY, {_COUNTS_SCHEMA}"
        )
        totals_schema = (
            f"{id_schema}, {_COUNTS_SCHEMA}, weight BIGINT, distinct_keys BIGINT"
        )
        return self._store(
            partial_counts_df.groupBy("bucket").applyInArrow(
                _sum_key_counts, totals_schema
            )
        )

    def apply(
        self,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        totals_df: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block's documents and the block's rows of `totals_df`."""

        def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            return func(_deserialize_batch(block["payload"][0]), totals)

        cogrouped = self._rows.groupBy("block").cogroup(totals_df.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)
