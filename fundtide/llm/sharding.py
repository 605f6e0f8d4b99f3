"""Partition documents into shards of equal byte size with a k-d tree, using only built-in functions.

Each shard covers a bounding box in metadata space, so readers that filter by language, source or
length range can skip most shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup
from fundtide.operators.ordering import add_row_number, add_exclusive_cumsum
from fundtide.storage import checkpoint, checkpoint_with_metrics

DIMENSIONS = ("lang", "source", "log1p(n_chars)")
TARGET_BYTES = 1 << 30
ROW_OVERHEAD = 16

_TEXT_BYTES_EXPR = "binary(coalesce(string(text), ''))"
_SIZE_EXPR = f"bigint(length({_TEXT_BYTES_EXPR}) + {ROW_OVERHEAD})"
_CHECKSUM_EXPR = f"crc32({_TEXT_BYTES_EXPR})"


def _to_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Map each document to a `point` and drop its text. Non-numeric dimensions are hashed."""
    coordinates = (
        (
            f"if(abs(double({expr})) < double('inf'), double({expr}), NULL)"
            if isinstance(field.dataType, NumericType)
            else f"double(xxhash64({expr}))"
        )
        for expr, field in zip(dimensions, docs.selectExpr(*dimensions).schema)
    )
    return docs.selectExpr(
        "doc_id",
        f"{_SIZE_EXPR} AS size",
        f"{_CHECKSUM_EXPR} AS text_crc32",
        f"array({', '.join(coordinates)}) AS point",
    )


def _axis_width(axis: int) -> str:
    return f"coalesce(max(point[{axis}]) / 2 - min(point[{axis}]) / 2, 0D)"


def _split_nodes(
    nodes: DataFrame, global_widths: Sequence[float], shard_bytes: float
) -> DataFrame:
    """Split every node at one tree level. A node covers `leaves` shards, starting at `shard`.

    Sorting by node and then by the node's widest axis gives each row a global byte offset, and
    shard i should start at i * `shard_bytes`. Splitting at that offset finds the weighted median
    without propagating error to lower levels.
    """
    relative_widths = (
        f"{_axis_width(axis)} / {width or 1.0!r}D"
        for axis, width in enumerate(global_widths)
    )
    widths_expr = f"array({', '.join(relative_widths)})"
    widest_axis_expr = (
        f"int(array_position({widths_expr}, array_max({widths_expr}))) - 1"
    )
    with_axis = nodes.join(
        lookup(aggregate(nodes, ["shard"], axis=widest_axis_expr)), "shard"
    )
    sort_keys = ["shard", F.expr("point[axis]"), "text_crc32", "doc_id"]
    with_offsets = with_sql_columns(
        add_exclusive_cumsum(with_axis, sort_keys, "size", "before"),
        half="int(leaves DIV 2)",
    )
    is_upper = f"(leaves = 1 OR before + size / 2 >= (shard + half) * {shard_bytes!r}D)"
    children = with_sql_columns(
        with_offsets,
        shard=f"if({is_upper}, shard + half, shard)",
        leaves=f"if({is_upper}, leaves - half, half)",
    )
    return children.select(*nodes.columns)


def assign_shards(
    docs: DataFrame,
    num_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    `slot` is the zero-based position within the shard, ordered by ID. Nodes are split until they
    hold `target_bytes`, or the total size divided by `num_shards` if given. A document's size is
    its UTF-8 byte length (0 if null) plus 16. Each shard is within one document of the target;
    some shards are empty if there are too few documents.

    `dimensions` are SQL expressions whose ranges are normalized by their range over the whole
    table. Null numeric values sort first, and a null categorical value is its own category. Ties
    are broken by checksum and then by ID, so duplicate texts with the same metadata are colocated
    unless balancing requires a split between them. Only these few columns are shuffled, using
    range partitioning, so no node or hot key is concentrated in a single task.
    """
    if (
        target_bytes < 1
        or (num_shards is not None and num_shards < 1)
        or not dimensions
    ):
        raise ValueError("Sharding needs a positive target and at least one dimension.")
    points, total_bytes, *global_widths = checkpoint_with_metrics(
        _to_points(docs, dimensions),
        "coalesce(sum(size), 1)",
        *map(_axis_width, range(len(dimensions))),
    )
    num_shards = num_shards or math.ceil(total_bytes / target_bytes)

    # Checkpoint so that constant folding does not remove the root's join key from the first join.
    nodes = checkpoint(with_sql_columns(points, shard="0", leaves=str(num_shards)))
    for _ in range((num_shards - 1).bit_length()):
        nodes = checkpoint(_split_nodes(nodes, global_widths, total_bytes / num_shards))

    assignments = nodes.select("doc_id", "size", "text_crc32", "shard")
    numbered = add_row_number(
        assignments, ["shard", "doc_id", "text_crc32", "size"], "number"
    )
    shard_starts = lookup(aggregate(numbered, ["shard"], first="min(number)"))
    return numbered.join(shard_starts, "shard").selectExpr(
        *assignments.columns, "number - first AS slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write `docs` to the new directory `path` as Parquet, partitioned by shard and sorted by slot.

    The `shard` and `slot` columns from `assign_shards` replace any existing columns of those names.
    """
    keyed_docs = docs.drop("shard", "slot").selectExpr(
        f"struct(doc_id, {_SIZE_EXPR} AS size, {_CHECKSUM_EXPR} AS text_crc32) AS key",
        "struct(*) AS row",
    )
    slots = assignments.selectExpr(
        "struct(doc_id, size, text_crc32) AS key", "shard", "slot"
    )
    # Rows with the same ID and text each have their own slot, so number both sides to join one-to-one.
    numbered_docs = with_sql_columns(
        keyed_docs,
        turn="row_number() OVER (PARTITION BY key ORDER BY xxhash64(string(row)))",
    )
    slots = with_sql_columns(
        slots, turn="row_number() OVER (PARTITION BY key ORDER BY shard, slot)"
    )
    sharded_docs = numbered_docs.join(slots.hint("merge"), ["key", "turn"]).select(
        "row.*", "shard", "slot"
    )
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
