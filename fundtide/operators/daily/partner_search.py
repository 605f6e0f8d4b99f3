"""Approximate nearest-neighbour search for each fund's most correlated partner.

To avoid comparing all pairs, the search relies on correlated funds having similar correlations with
other funds. A small subset of funds serve as *landmarks*. Each fund is assigned to the inverted
lists of its nearest landmarks and compared only with the funds in those lists. One pass takes about
n^1.5 log n comparisons, and every reported correlation is exact.

Recall depends on the data, so it is measured against an exhaustive search for a sample of funds.
Passes repeat with new landmarks until the miss rate on that sample is low enough. In the worst
case, every fund is used as a landmark and the result is exact.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.functions.numbers import round_for_comparison
from fundtide.joins import lookup
from fundtide.operators import tiles
from fundtide.operators.daily.correlation import CorrelatedTile, ReturnSeries
from fundtide.storage import checkpoint, checkpoint_with_metrics

# A partner counts as a hit if its correlation is within this tolerance of the true best.
_TOLERANCE = 0.1
# With a true miss rate of 10%, only about 1 in 7,000 samples of 200 shows a rate of 3% or less.
_FUND_SAMPLE_SIZE = 200
_MAX_MISS_RATE = 0.03

_MATCHES_SCHEMA = "fund STRING, partner STRING, shared_days BIGINT, correlation DOUBLE, remoteness DOUBLE"


def _compute_affinity(correlation: np.ndarray, is_valid: np.ndarray) -> np.ndarray:
    """Compute the market-adjusted similarity of each row fund to each column fund, in [-1, 1].

    Raw correlation would skew assignments towards the landmarks that best track the market.
    """

    def centre_columns(values: np.ndarray) -> np.ndarray:
        values = np.where(is_valid, values, 0.0)
        return (values - values.sum(axis=0) / is_valid.sum(axis=0).clip(1)) * is_valid

    def normalise_columns(values: np.ndarray) -> np.ndarray:
        return values / np.linalg.norm(values, axis=0).clip(1e-9)

    row_means = correlation.sum(axis=1, where=is_valid) / is_valid.sum(axis=1).clip(1)
    market_factor = normalise_columns(centre_columns(row_means[:, None]))
    deviations = centre_columns(correlation)
    return normalise_columns(
        deviations - market_factor * (market_factor * deviations).sum(axis=0)
    )


def _find_closest_per_tile(
    tiled: DataFrame, group_keys: list[str], min_shared_days: int, top_k: int = 0
) -> DataFrame:
    """Find each fund's best match per tile, and each row fund's `top_k` nearest column funds.

    If fewer than `top_k` have a correlation over at least `min_shared_days`, the remaining slots go
    to the funds with the most shared days, with a null correlation.
    """

    def find_matches(table: pa.Table) -> pa.Table:
        tile = CorrelatedTile(table)
        is_valid = (tile.shared_days >= min_shared_days) & ~np.isnan(tile.correlation)
        similarity = (
            _compute_affinity(tile.correlation, is_valid) if top_k else tile.correlation
        )
        distance = np.where(is_valid, -similarity, 2 + 1 / (1 + tile.shared_days))
        is_selected = np.zeros_like(is_valid)
        if top_k:
            np.put_along_axis(
                is_selected, distance.argsort(axis=1, kind="stable")[:, :top_k], True, 1
            )
        fund_ids = tile.names.combine_chunks().dictionary_encode().indices.to_numpy()
        is_candidate = is_valid & (fund_ids[tile.rows, None] != fund_ids[tile.columns])
        candidate_scores = np.where(is_candidate, tile.correlation, -np.inf)
        for axis in (0, 1) if candidate_scores.size else ():
            np.put_along_axis(
                is_selected,
                candidate_scores.argmax(axis=axis, keepdims=True),
                True,
                axis,
            )
        i, j = np.nonzero(is_selected)
        return pa.table(
            {
                "fund": tile.names.take(tile.rows[i]),
                "partner": tile.names.take(tile.columns[j]),
                "shared_days": tile.shared_days[i, j],
                "correlation": pa.array(tile.correlation[i, j], mask=~is_valid[i, j]),
                "remoteness": distance[i, j],
            }
        )

    return tiled.groupBy(*group_keys, *tiles.TILE).applyInArrow(
        find_matches, _MATCHES_SCHEMA
    )


def _select_best_matches(
    matches: DataFrame, previous_matches: DataFrame | None = None
) -> DataFrame:
    """Select each fund's best match from new and previous matches, treating pairs as symmetric."""
    if previous_matches is not None:
        matches = matches.select(*previous_matches.columns).union(previous_matches)
    symmetric_matches = matches.filter(
        "fund != partner AND correlation IS NOT NULL"
    ).selectExpr(
        "stack(2, fund, partner, partner, fund) AS (fund, partner)",
        "shared_days",
        "correlation",
    )
    match_expr = f"struct({round_for_comparison('-correlation')}, partner, shared_days, correlation)"
    best_matches = aggregate(symmetric_matches, ["fund"], best=f"min({match_expr})")
    return best_matches.select(
        "fund", "best.partner", "best.shared_days", "best.correlation"
    )


def _build_exhaustive_tiles(
    series: ReturnSeries, bucket_filter: str, num_buckets: int
) -> DataFrame:
    """Build tiles that pair every fund with the funds in one of `num_buckets` equal buckets."""
    # Affinities are relative to their tile, so the block count must not depend on the core count.
    num_blocks = max(1, math.ceil(series.funds / series.block_size))
    funds = series.table
    return tiles.rectangle(
        funds,
        num_blocks,
        funds.filter(bucket_filter),
        math.ceil(num_blocks / num_buckets),
    )


def _sample_best_matches(
    series: ReturnSeries, min_shared_days: int
) -> tuple[DataFrame, int]:
    """Sample funds that have a partner; return their exact `best` correlations and the count."""
    num_buckets = max(1, series.funds // (2 * _FUND_SAMPLE_SIZE))
    bucket_expr = f"pmod(xxhash64(fund, 'sample'), {num_buckets})"
    exact_matches = None
    for bucket in range(num_buckets):
        matches = _find_closest_per_tile(
            _build_exhaustive_tiles(series, f"{bucket_expr} = {bucket}", num_buckets),
            [],
            min_shared_days,
        )
        sampled = _select_best_matches(matches, exact_matches).filter(
            f"{bucket_expr} <= {bucket}"
        )
        exact_matches, sample_size = checkpoint_with_metrics(sampled, "count(*)")
        if sample_size >= _FUND_SAMPLE_SIZE:
            break
    return exact_matches.selectExpr("fund", "correlation AS best"), sample_size


def _search_inverted_lists(
    series: ReturnSeries,
    nearest_landmarks: DataFrame,
    lists_per_fund: int,
    min_shared_days: int,
) -> DataFrame:
    """Assign each fund to its `lists_per_fund` nearest landmarks and match funds within each list.

    Large lists are split into more tiles rather than truncated.
    """
    rank_expr = "row_number() OVER (PARTITION BY fund ORDER BY remoteness, partner)"
    assignments = with_sql_columns(nearest_landmarks, choice=rank_expr).filter(
        f"choice <= {lists_per_fund}"
    )
    members = assignments.selectExpr("fund", "partner AS landmark")
    block_counts = aggregate(
        members, ["landmark"], blocks=f"int(ceil(count(*) / {series.block_size}))"
    )
    inverted_lists = members.join(lookup(block_counts), "landmark").join(
        series.table.hint("merge"), "fund"
    )
    return _find_closest_per_tile(
        tiles.triangle(inverted_lists, "blocks"), ["landmark"], min_shared_days
    )


def find_nearest_partners(series: ReturnSeries, min_shared_days: int = 30) -> DataFrame:
    """Find each fund's approximately most correlated `partner`, or null if none is found.

    Funds with constant returns or fewer than `min_shared_days` returns are excluded.
    """
    funds = series.table.filter(
        f"size(days) >= {min_shared_days:d} AND array_min(returns) < array_max(returns)"
    )
    series = replace(series, table=funds, funds=funds.count())
    sample, sample_size = _sample_best_matches(series, min_shared_days)
    lists_per_fund = math.ceil(math.log(max(2, series.funds)))
    num_buckets = max(1, math.ceil(math.sqrt(series.funds) / lists_per_fund))
    best_matches = None
    for bucket in range(num_buckets):
        tiled = _build_exhaustive_tiles(
            series,
            f"pmod(xxhash64(fund, 'landmark'), {num_buckets}) = {bucket}",
            num_buckets,
        )
        nearest_landmarks = checkpoint(
            _find_closest_per_tile(tiled, [], min_shared_days, lists_per_fund)
        )
        list_matches = _search_inverted_lists(
            series, nearest_landmarks, lists_per_fund, min_shared_days
        )
        best_matches = checkpoint(
            _select_best_matches(list_matches.union(nearest_landmarks), best_matches)
        )
        num_hits = (
            sample.join(best_matches, "fund")
            .filter(f"correlation >= best - {_TOLERANCE}")
            .count()
        )
        if sample_size - num_hits <= _MAX_MISS_RATE * sample_size:
            break
    return funds.select("fund").join(best_matches, "fund", "left")
