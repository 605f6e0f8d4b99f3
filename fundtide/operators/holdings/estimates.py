"""Sketch-based summaries for dashboards. Sketch size is bounded regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import hll_union_agg

from fundtide.frames import aggregate, with_sql_columns
from fundtide.functions.calendar import month_start


def approx_client_counts(holdings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct clients per month and fund. Total rows have a null month or fund.

    Totals are computed by merging the HyperLogLog sketches of each month and fund. The default
    `precision` has a standard error of about 0.8%. Accepts either lots or holdings.
    """
    sketches = aggregate(
        with_sql_columns(holdings, month=month_start("snapshot_date")),
        ["month", "fund"],
        sketch=f"hll_sketch_agg(client_id, {precision:d})",
    )
    merged = sketches.cube("month", "fund").agg(hll_union_agg("sketch").alias("sketch"))
    # Union each sketch with itself, because an unmerged sketch's estimate depends on input order.
    estimates = with_sql_columns(
        merged, approx_clients="hll_sketch_estimate(hll_union(sketch, sketch))"
    )
    return estimates.filter("approx_clients > 0").drop("sketch")


def approx_unit_quantiles(holdings: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Return each fund's row count and the exact min, max and approximate quartiles of units."""
    summary = aggregate(
        holdings,
        ["fund"],
        row_count="count(*)",
        min_units="min(units)",
        max_units="max(units)",
        quartiles=f"percentile_approx(units, array(0.25, 0.5, 0.75), {round(1 / rank_error)})",
    )
    quartile_exprs = (
        "quartiles[0] AS p25",
        "quartiles[1] AS p50",
        "quartiles[2] AS p75",
    )
    return summary.selectExpr(
        "fund", "row_count", "min_units", *quartile_exprs, "max_units"
    )
