"""An exact similarity join by recursive pivot partitioning (Jacox and Samet, "Quickjoin", 2008).

Each member row holds a `node`, its `shingles`, its number of `copies` and its `region`. Within a
region, `is_probe` marks nodes to find matches for, and `is_target` marks candidate matches. A split
assigns each probe to the Voronoi cell of its nearest pivot and replicates each target to every cell
whose window contains it, so each matching probe-target pair ends up in exactly one cell.

Spark splits regions that are too large for one task; each task then applies the same algorithm.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup
from fundtide.llm import metric_space
from fundtide.llm.metric_space import DISTANCE_EPSILON, NUM_PIVOTS, MIN_PROGRESS_RATIO
from fundtide.operators.graphs import union_edges
from fundtide.storage import Materializer

# A member's load is its shingle count plus a constant, so the limit bounds both pairs and bytes.
MAX_REGION_LOAD = 2_000_000
MEMBER_LOAD = 1000

_MEMBER_COLUMNS = ["node", "copies", "load", "shingles"]


def _decode_shingle_sets(rows: pa.Table) -> list[np.ndarray]:
    return [np.frombuffer(value, np.uint64) for value in rows["shingles"].to_pylist()]


def _assign_to_cells(
    radius: float, members: pa.Table, pivot_candidates: pa.Table
) -> pa.Table:
    """Replicate a slice of a region's members to their cells.

    `is_core` marks members within half the radius of the pivot, which all match each other.
    """
    pivots = metric_space.choose_pivots(
        _decode_shingle_sets(pivot_candidates.sort_by("node")), radius
    )
    sets = _decode_shingle_sets(members)
    distances = (
        metric_space.jaccard_distances(sets, pivots)
        if sets
        else np.empty((0, len(pivots)))
    )
    is_probe, is_target = metric_space.compute_cell_membership(distances, radius)
    is_probe &= members["is_probe"].to_numpy()[:, None]
    is_target &= members["is_target"].to_numpy()[:, None]
    is_core = np.pad(distances <= radius / 2 - DISTANCE_EPSILON, [(0, 0), (0, 1)])
    row, cell = indices = np.nonzero(is_probe | is_target)
    columns = {
        name: members[name].take(row)
        for name in ["region", *_MEMBER_COLUMNS, "parent_load"]
    }
    roles = {"is_probe": is_probe, "is_target": is_target, "is_core": is_core}
    return pa.table(
        columns | {"cell": cell} | {name: mask[indices] for name, mask in roles.items()}
    )


def _split_regions(
    members: DataFrame, radius: float, max_load: int, materialize: Materializer
) -> DataFrame:
    """Split each region around pivots sampled from its probes, in task-sized slices."""
    sliced = with_sql_columns(
        members,
        parent_load="region_load",
        slices=f"int(ceil(region_load / {max_load}))",
        draw="xxhash64(node, region)",
    )
    bucketed = with_sql_columns(
        sliced.filter("is_probe"), lot=f"pmod(draw, {NUM_PIVOTS})"
    )
    sampled_nodes = aggregate(
        bucketed, ["region", "lot"], node="min_by(node, draw)"
    ).drop("lot")
    candidates = materialize(sliced.join(lookup(sampled_nodes), ["region", "node"]))
    candidates = candidates.selectExpr(
        "region", "node", "shingles", "explode(sequence(1, slices)) AS slice"
    )
    by_slice = with_sql_columns(sliced, slice="int(pmod(draw, slices)) + 1").groupBy(
        "region", "slice"
    )
    children = by_slice.cogroup(candidates.groupBy("region", "slice")).applyInArrow(
        lambda slice_members, pivots: _assign_to_cells(radius, slice_members, pivots),
        "region BIGINT, node BIGINT, copies BIGINT, load BIGINT, shingles BINARY, "
        "parent_load BIGINT, cell BIGINT, is_probe BOOLEAN, is_target BOOLEAN, is_core BOOLEAN",
    )
    return materialize(
        with_sql_columns(children, region="xxhash64(region, cell)").drop("cell")
    )


def _tile_regions(members: DataFrame, max_load: int) -> DataFrame:
    """Split regions that pivots cannot separate into tiles of one probe group and one target group.

    Core members get separate groups with negative ids. Two core groups need no comparison.
    """
    group_counts = {
        f"{role}_{kind}": f"ceil(2 * sum(if(is_{role} AND is_core = {is_core}, load, 0)) / {max_load})"
        for role in ("probe", "target")
        for kind, is_core in (("core", "true"), ("rest", "false"))
    }
    with_counts = members.join(
        lookup(aggregate(members, ["region"], **group_counts)), "region"
    )

    def replicate_to_tiles(role: str, other_role: str) -> DataFrame:
        bucket = f"pmod(xxhash64(node), if(is_core, {role}_core, {role}_rest))"
        start = f"if(is_core, 0, -{other_role}_core)"
        end = f"{other_role}_rest"
        replicated = with_counts.filter(f"is_{role} AND {start} < {end}").selectExpr(
            "*",
            f"if(is_core, -1 - {bucket}, {bucket}) AS {role}_group",
            f"explode(sequence({start}, {end} - 1)) AS {other_role}_group",
        )
        tile = "xxhash64(region, probe_group, target_group) AS region"
        return replicated.selectExpr(
            tile, *_MEMBER_COLUMNS, f"true AS is_{role}", f"false AS is_{other_role}"
        )

    return replicate_to_tiles("probe", "target").unionByName(
        replicate_to_tiles("target", "probe")
    )


def _link_cores(members: DataFrame) -> DataFrame:
    """Link the members of each core without comparing them, using the triangle inequality."""
    core = members.filter("is_core").drop("shingles")
    targets = aggregate(
        core.filter("is_target"), ["region"], root="min(node)", linked="sum(copies)"
    )
    # A core's probes are a subset of its targets. The remaining targets are probes in other regions.
    return (
        core.filter("is_probe")
        .join(lookup(targets), "region")
        .select("node", "root", "linked")
    )


def _join_region(threshold_percent: int, members: pa.Table) -> pa.Table:
    members = members.sort_by("node")
    probes, targets = (
        np.flatnonzero(members[role]) for role in ("is_probe", "is_target")
    )
    copies = members["copies"].to_numpy()
    root = np.arange(len(members))
    linked = np.zeros(len(members), np.int64)
    for probe, target in metric_space.find_similar_pairs(
        _decode_shingle_sets(members), probes, targets, threshold_percent
    ):
        root = union_edges(root, probe, target)
        np.add.at(linked, probe, copies[target])
    return pa.table(
        {"node": members["node"], "root": members["node"].take(root), "linked": linked}
    )


def join_regions(
    members: DataFrame,
    threshold_percent: int,
    materialize: Materializer,
    max_load: int = MAX_REGION_LOAD,
) -> DataFrame:
    """Find all matches among the members (`region`, `node`, `copies`, `shingles`) of each region.

    Tasks never emit individual pairs. Instead, each `node` gets rows with a `root` it is connected
    to, and its `linked` values sum to the total copies of all matching nodes, including itself.
    """
    members = with_sql_columns(
        members,
        load=f"bigint(length(shingles) / 8) + {MEMBER_LOAD}",
        parent_load="bigint(NULL)",
        is_probe="true",
        is_target="true",
        is_core="false",
    )
    members = materialize(members)
    leaves = []
    core_links = []
    while True:
        regions = aggregate(
            members,
            ["region"],
            region_load="sum(load)",
            action=f"""CASE
                WHEN NOT bool_or(is_probe) THEN 'drop'
                WHEN sum(load) <= {max_load} OR count(*) <= 2 THEN 'join'
                WHEN sum(load) > {MIN_PROGRESS_RATIO} * max(parent_load) THEN 'tile'
                ELSE 'split' END""",
        )
        regions = lookup(regions)
        actions = {
            action for (action,) in regions.select("action").distinct().collect()
        }
        planned = members.join(regions, "region")
        joinable = planned.filter("action = 'join'")
        leaves.append(
            joinable.select("region", *_MEMBER_COLUMNS, "is_probe", "is_target")
        )
        if "tile" in actions:
            leaves.append(_tile_regions(planned.filter("action = 'tile'"), max_load))
            core_links.append(_link_cores(planned.filter("action = 'tile'")))
        if "split" not in actions:
            break
        members = _split_regions(
            planned.filter("action = 'split'"),
            1 - threshold_percent / 100,
            max_load,
            materialize,
        )

    joined = (
        reduce(DataFrame.unionByName, leaves)
        .groupBy("region")
        .applyInArrow(
            lambda region: _join_region(threshold_percent, region),
            "node BIGINT, root BIGINT, linked BIGINT",
        )
    )
    return materialize(reduce(DataFrame.unionByName, core_links, joined))
