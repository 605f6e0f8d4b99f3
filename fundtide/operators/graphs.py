"""Connected components and PageRank over an edge list with `source` and `target` columns.

Both use the same distributed algorithm regardless of graph size: edges are partitioned across the
cluster, and joins and aggregations are repeated until convergence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, get_parallelism, with_sql_columns
from fundtide.joins import broadcast_if_small, materialize_with_size
from fundtide.storage import checkpoint, checkpoint_with_metrics

EDGES_PER_TASK = 1_000_000


def union_edges(
    roots: np.ndarray, source: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find forest, where `roots` maps each index to the lowest in its set."""
    while (is_unmerged := roots[source] != roots[target]).any():
        source = source[is_unmerged]
        target = target[is_unmerged]
        source_roots = roots[source]
        target_roots = roots[target]
        np.minimum.at(
            roots,
            np.maximum(source_roots, target_roots),
            np.minimum(source_roots, target_roots),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the connected node with the lowest `draw` within each chunk of edges."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= EDGES_PER_TASK:
            yield from _find_roots(pa.Table.from_batches(buffer)).to_batches()
            buffer, num_rows = [], 0
    if buffer:
        yield from _find_roots(pa.Table.from_batches(buffer)).to_batches()


def _find_roots(edges: pa.Table) -> pa.Table:
    sides = (
        edges.select([column, f"{column}_draw"]) for column in ("source", "target")
    )
    endpoints = pa.concat_tables(
        side.rename_columns(["node", "draw"]) for side in sides
    )
    nodes = (
        endpoints.group_by(["node", "draw"], use_threads=False)
        .aggregate([])
        .sort_by("draw")
    )
    node_indices = pc.index_in(endpoints["node"], nodes["node"]).to_numpy()
    roots = nodes.take(union_edges(np.arange(len(nodes)), *node_indices.reshape(2, -1)))
    return pa.table([nodes["node"], *roots.columns], ["source", "target", "draw"])


def _build_spanning_forest(
    edges: DataFrame, num_edges: int, iteration: int
) -> DataFrame:
    """Replace the edges in each partition with an edge from each node to its local root."""
    draw_exprs = {
        f"{column}_draw": f"xxhash64({column}, {iteration})" if iteration else column
        for column in edges.columns
    }
    coalesced = with_sql_columns(edges, **draw_exprs).coalesce(
        max(get_parallelism(edges), math.ceil(num_edges / EDGES_PER_TASK))
    )
    schema = coalesced.selectExpr("source", "target", "source_draw AS draw").schema
    return coalesced.mapInArrow(_merge_partition, schema)


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF(column, "_merged"), column, "left")
    return with_sql_columns(joined, **{column: f"coalesce(_merged, {column})"}).select(
        *df.columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, identified by any one member.

    Uses randomised contraction: each iteration merges nodes into a connected node with a lower
    random rank (`draw`), which shrinks the graph by a constant factor on average (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). The first iteration ranks nodes by
    their own value, which immediately resolves any star centred on its lowest node. Edges are
    merged within their partitions, so a high-degree node's edges are never gathered in one task.
    """
    edges, num_edges = checkpoint_with_metrics(
        edges.select("source", "target"), "count(*)"
    )
    components = None
    for iteration in count():
        forest, num_edges = checkpoint_with_metrics(
            _build_spanning_forest(edges, num_edges, iteration), "count(*)"
        )
        if iteration and not num_edges:
            return components.toDF("node", "component")
        materialised, mapping_size = materialize_with_size(
            aggregate(forest, ["source"], component="min_by(target, draw)")
        )
        mapping = broadcast_if_small(materialised, mapping_size)
        components = (
            _relabel(components, "component", mapping) if iteration else materialised
        )
        contracted = _relabel(
            _relabel(forest.drop("draw"), "source", mapping), "target", mapping
        )
        edges = contracted.filter("source != target")


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each `node`'s `weight_in`, `weight_out` and PageRank `score`, using edge `weight`.

    Uses power iteration, with dangling nodes distributing their score uniformly, and stops once the
    L1 error is guaranteed to be within `tolerance`. A high-degree node's incoming edges are summed
    before the shuffle, and adaptive query execution handles the skew in its outgoing edges.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1: {damping}")
    edges = checkpoint(edges.select("source", "target", "weight"))
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, is_source)", "weight"
    )
    nodes = aggregate(
        endpoints,
        ["node"],
        weight_in="sum(if(is_source, 0, weight))",
        weight_out="sum(if(is_source, weight, 0))",
    )
    nodes, num_nodes, dangling_mass = checkpoint_with_metrics(
        nodes, "count(*)", "avg(int(weight_out = 0))"
    )
    scores = with_sql_columns(nodes, score=f"1D / {num_nodes or 1}")
    delta = math.inf if num_nodes else 0
    while delta * damping / (1 - damping) > tolerance:
        base_score = (1 - damping + damping * dangling_mass) / num_nodes
        contributions = edges.join(
            scores.withColumnRenamed("node", "source"), "source"
        ).selectExpr("target AS node", "score * weight / weight_out AS inflow")
        updated = aggregate(
            scores.unionByName(contributions, allowMissingColumns=True),
            ["node"],
            weight_in="max(weight_in)",
            weight_out="max(weight_out)",
            score=f"{base_score!r}D + {damping!r}D * coalesce(sum(inflow), 0D)",
            previous="max(score)",
        )
        scores, delta, dangling_mass = checkpoint_with_metrics(
            updated, "sum(abs(score - previous))", "sum(if(weight_out = 0, score, 0D))"
        )
    return scores.drop("previous")
