"""Incremental fund statistics from monthly aggregates, so a correction recomputes only its month.

A corrected row cannot be subtracted from a minimum or maximum. Instead, its month is re-aggregated
and the monthly aggregates are pooled (Chan, Golub and LeVeque, "Updating formulae and a pairwise
algorithm for computing sample variances", 1979).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.functions.calendar import format_month
from fundtide.operators.daily.statistics import STATISTICS

# The distinct value expressions that the statistics aggregate.
_SERIES = list(dict.fromkeys(statistic.values for statistic in STATISTICS))


def monthly_moments(history: DataFrame) -> DataFrame:
    """Compute the count, sum, population variance, min and max per fund, `month` and `series`."""
    series_values = history.filter("fund IS NOT NULL").selectExpr(
        "fund",
        f"{format_month('trade_date')} AS month",
        f"array({', '.join(_SERIES)}) AS values",
    )
    return aggregate(
        series_values.selectExpr(
            "fund", "month", "posexplode(values) AS (series, value)"
        ),
        ["fund", "month", "series"],
        size="count(value)",
        total="sum(value)",
        variance="var_pop(value)",
        low="min(value)",
        high="max(value)",
    )


def pooled_statistics(moments: DataFrame) -> DataFrame:
    """Pool the `monthly_moments` of all months into the same result as `fund_statistics`."""
    series_window = "OVER (PARTITION BY fund, series)"
    mean_expr = f"try_divide(sum(total) {series_window}, sum(size) {series_window})"
    sum_of_squares = (
        "sum(size * (variance + pow(try_divide(total, size) - overall_mean, 2)))"
    )
    pooled = aggregate(
        with_sql_columns(moments, overall_mean=mean_expr),
        ["fund", "series"],
        sum="sum(total)",
        mean="max(overall_mean)",
        std=f"if(min(low) < max(high), sqrt({sum_of_squares} / (sum(size) - 1)), 0D)",
        min="min(low)",
        max="max(high)",
    )
    statistic_exprs = {
        s.name: f"coalesce(max(if(series = {_SERIES.index(s.values)}, {s.kind}, NULL)), 0D)"
        for s in STATISTICS
    }
    return aggregate(pooled, ["fund"], **statistic_exprs)
