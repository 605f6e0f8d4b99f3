"""Fund co-occurrence analysis. A client's portfolio is the set of all funds they have ever held."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundtide.frames import aggregate, get_parallelism, with_sql_columns, get_task_count
from fundtide.joins import lookup
from fundtide.operators import tiles
from fundtide.operators.holdings.balances import POSITION_KEY
from fundtide.operators.holdings.clients import clients_per_fund, funds_per_client
from fundtide.storage import checkpoint

# Portfolios up to this size are exploded into fund pairs; larger ones use matrix multiplication.
MAX_NARROW_PORTFOLIO_SIZE = 64
_CLIENTS_PER_TILE = 4096


def _collect_portfolios(positions: DataFrame) -> DataFrame:
    """Collect each client's sorted `funds`. Array size is bounded by the distinct fund count."""
    return aggregate(positions, ["client_id"], funds="sort_array(collect_list(fund))")


def _count_combinations(positions: DataFrame) -> DataFrame:
    return aggregate(
        _collect_portfolios(positions).filter("size(funds) > 1"),
        ["funds"],
        count="count(*)",
    )


def fund_combinations(positions: DataFrame) -> DataFrame:
    """Count clients per distinct portfolio of two or more funds, sorted by descending count."""
    labelled = _count_combinations(positions).selectExpr(
        "array_join(funds, ', ') AS funds_combo",
        "count",
        "bigint(size(funds)) AS num_funds",
    )
    return labelled.orderBy(desc("count"), "funds_combo")


def hash_portfolios(positions: DataFrame) -> DataFrame:
    """Return one row per distinct combination of two or more funds, identified by a 128-bit hash.

    The hash is partially aggregated before the shuffle, so fund lists are never collected.
    """
    hash_exprs = {
        half: f"bit_xor(xxhash64('{half}', fund))" for half in ("high", "low")
    }
    portfolios = aggregate(positions, ["client_id"], funds="count(*)", **hash_exprs)
    return portfolios.filter("funds > 1").drop("client_id").distinct()


def combination_count(combinations: DataFrame) -> DataFrame:
    """Return the row count of `fund_combinations` or `hash_portfolios` output as a single row."""
    return aggregate(combinations, [], total_unique_combinations="count(*)")


def _count_narrow_overlaps(positions: DataFrame) -> DataFrame:
    """Return partial shared-client counts by exploding each distinct portfolio into fund pairs."""
    exploded = _count_combinations(positions).selectExpr(
        "*", "posexplode(funds) AS (place, fund_1)"
    )
    return exploded.selectExpr(
        "fund_1", "explode(slice(funds, 1, place)) AS fund_2", "count"
    )


def _count_shared_clients(tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("fund")
    rows, columns = tiles.sides(tile)
    membership = tiles.unpack(tile["clients"]).astype(np.float32)
    shared_counts = (membership[rows] @ membership[columns].T).astype(np.int64)
    pair_mask = tiles.distinct_pairs(rows, columns) & (shared_counts > 0)
    fund_1, fund_2 = map(
        tile["fund"].take, tiles.pair_positions(rows, columns, pair_mask)
    )
    return pa.table(
        {"fund_1": fund_1, "fund_2": fund_2, "count": shared_counts[pair_mask]}
    )


def _count_wide_overlaps(
    positions: DataFrame, num_clients: int, block_size: int
) -> DataFrame:
    """Count shared clients per fund pair and client group using fund-by-client matrix products."""
    num_groups = math.ceil(num_clients / _CLIENTS_PER_TILE)
    bucketed = with_sql_columns(
        positions, client_group=f"pmod(xxhash64(client_id), {num_groups})"
    )
    holders = aggregate(
        bucketed, ["client_group", "fund"], clients="collect_list(client_id)"
    )
    num_funds = positions.select("fund").distinct().count()
    num_blocks = tiles.block_count(num_funds, get_parallelism(positions), block_size)
    return (
        tiles.triangle(holders, num_blocks)
        .groupBy("client_group", *tiles.TILE)
        .applyInArrow(
            _count_shared_clients, "fund_1 STRING, fund_2 STRING, count BIGINT"
        )
    )


def fund_pair_overlap(
    positions: DataFrame,
    max_narrow_size: int = MAX_NARROW_PORTFOLIO_SIZE,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Return the shared client count and Jaccard index of each pair of funds held together.

    A nominee account may hold nearly every fund, and exploding its pairs would take quadratic time
    in a single task. Such wide portfolios use tiled matrix multiplication, which is still exact.
    """
    positions = checkpoint(positions.select(*POSITION_KEY))
    wide_clients = checkpoint(
        funds_per_client(positions).filter(f"num_funds > {max_narrow_size:d}")
    )
    if num_wide_clients := wide_clients.count():
        wide_clients = lookup(wide_clients)
        counts = _count_narrow_overlaps(
            positions.join(wide_clients, "client_id", "left_anti")
        ).union(
            _count_wide_overlaps(
                positions.join(wide_clients, "client_id", "left_semi"),
                num_wide_clients,
                block_size,
            )
        )
    else:
        counts = _count_narrow_overlaps(positions)

    client_counts = lookup(clients_per_fund(positions))
    return (
        aggregate(counts, ["fund_1", "fund_2"], shared_clients="sum(count)")
        .join(client_counts.toDF("fund_1", "clients_1"), "fund_1")
        .join(client_counts.toDF("fund_2", "clients_2"), "fund_2")
        .selectExpr(
            "fund_1",
            "fund_2",
            "shared_clients",
            "clients_1",
            "clients_2",
            "shared_clients / (clients_1 + clients_2 - shared_clients) AS jaccard",
        )
    )


def frequent_fund_sets(
    positions: DataFrame, min_clients: int = 10, min_share: float = 0.001
) -> DataFrame:
    """Mine frequent itemsets of two or more funds with parallel FP-growth.

    Infrequent funds are pruned first, since no frequent itemset can contain one. At most
    `average portfolio size / min_share` funds remain, which bounds the size of every basket.
    """
    positions = checkpoint(positions.select(*POSITION_KEY))
    num_clients = positions.select("client_id").distinct().count()
    min_count = max(min_clients, math.ceil(Fraction(str(min_share)) * num_clients), 1)
    frequent_funds = lookup(
        clients_per_fund(positions).filter(f"unique_clients >= {min_count}")
    )
    baskets = _collect_portfolios(
        positions.join(frequent_funds, "fund", "left_semi")
    ).filter("size(funds) > 1")
    baskets = checkpoint(baskets.select("funds"))

    # Subtract 0.5 so that rounding cannot drop an itemset that is exactly at the threshold.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    num_partitions = get_task_count(baskets)
    model = FPGrowth(
        itemsCol="funds", minSupport=min_support, numPartitions=num_partitions
    ).fit(baskets)
    return model.freqItemsets.filter(
        f"size(items) > 1 AND freq >= {min_count}"
    ).selectExpr(
        "sort_array(items) AS funds",
        "bigint(size(items)) AS num_funds",
        "freq AS clients",
        f"try_divide(freq, {num_clients}) AS support",
    )
