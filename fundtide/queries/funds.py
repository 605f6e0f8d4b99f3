"""Queries on the fund history: outliers, statistics, returns, correlations and forecasts."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.notices import log
from fundtide.operators.daily import (
    correlation,
    forecast,
    outliers,
    periods,
    returns,
    statistics,
)
from fundtide.operators.daily.bridge import asset_bridge
from fundtide.operators.daily.partner_search import find_nearest_partners
from fundtide.plans.daily_report import build_forecasts, store_evolution
from fundtide.queries import inputs
from fundtide.storage import checkpoint, stage


def _load_net_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.history(spark, data_dir, ["net_assets"])


def _compute_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.correlate(inputs.load_return_series(spark, data_dir))


def _stage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(_compute_correlations(spark, data_dir).drop("shared_days"))


def _build_returns_pages(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return returns.wide_returns(returns_pivot(spark, data_dir))


def _build_matrix_pages(spark: SparkSession, data_dir: str) -> Iterator[DataFrame]:
    return correlation.wide_matrix(inputs.load_return_series(spark, data_dir))


# Maps each wide-format query (one column per fund) to the function that builds all of its pages.
PAGED = {
    "returns_pivot_wide": _build_returns_pages,
    "correlation_matrix_wide": _build_matrix_pages,
}


def _write_pages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    report = inputs.create_report(spark, "wide")
    pages = report.write_pages(name, PAGED[name](spark, data_dir))
    if len(pages) > 1:
        log.warning(
            "This is the first of %d pages. All are in %s", len(pages), report.path
        )
    return pages[name].orderBy(pages[name].columns[0])


def outliers_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose `pct` is more than two standard deviations from their fund's mean."""
    return outliers.outliers_by_fund(checkpoint(inputs.history(spark, data_dir)))


def outliers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose `pct` is more than two standard deviations from that day's mean."""
    return outliers.outliers_by_day(checkpoint(inputs.history(spark, data_dir)))


def outlier_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-fund and per-day outliers in one table, with their z-scores."""
    return outliers.review_outliers(
        checkpoint(inputs.history(spark, data_dir, ["pct"]))
    )


def signed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's volatility separately for positive and negative days."""
    return statistics.signed_volatility(inputs.history(spark, data_dir, ["pct"]))


def fund_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 18 summary statistics on each fund's net assets, trading activity and `pct`."""
    return statistics.fund_statistics(inputs.history(spark, data_dir))


def fund_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's dense rank on eight statistics."""
    return statistics.fund_rankings(fund_statistics(spark, data_dir))


def period_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the funds on eight statistics within each requested period."""
    full_history = inputs.history(
        spark, data_dir, period=periods.Period(date.min, date.max)
    )
    history_by_period = periods.join_periods(
        full_history, inputs.load_periods(spark, data_dir)
    )
    return statistics.period_rankings(history_by_period)


def asset_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative change in net assets between consecutive observations."""
    return returns.asset_returns(_load_net_assets(spark, data_dir))


def fund_asset_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each fund's monthly change in net assets into buys, sells and market effect."""
    return asset_bridge(
        inputs.history(spark, data_dir, ["net_assets", "buys", "sells"])
    )


def returns_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date-by-fund returns in long format, with one row per non-null value."""
    return returns.daily_returns(_load_net_assets(spark, data_dir))


def returns_pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns in wide format (16,383 fund columns per page) and return the first page."""
    return _write_pages(spark, data_dir, "returns_pivot_wide")


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of every ordered pair of funds."""
    return correlation.correlation_matrix(_compute_correlations(spark, data_dir))


def correlation_matrix_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the matrix in wide format (16,383 fund columns per page) and return the first page."""
    return _write_pages(spark, data_dir, "correlation_matrix_wide")


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unique fund pairs, sorted by descending correlation."""
    return correlation.correlation_pairs(_stage_correlations(spark, data_dir))


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all fund pairs, ranked by correlation and labelled for display."""
    return correlation.top_correlations(_stage_correlations(spark, data_dir))


def correlation_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's most and least correlated other fund."""
    return correlation.correlation_partners(inputs.load_return_series(spark, data_dir))


def correlation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's most and least correlated partners and its average correlations."""
    return correlation.correlation_summary(inputs.load_return_series(spark, data_dir))


def correlation_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster funds connected by correlations of 0.7 or more over at least 30 overlapping days."""
    return correlation.correlation_clusters(inputs.load_return_series(spark, data_dir))


def approx_correlation_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's approximate nearest neighbour, for inputs too large to compare all pairs."""
    return find_nearest_partners(inputs.load_return_series(spark, data_dir))


def fund_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily time series of the requested funds."""
    funds = inputs.load_fund_requests(spark, data_dir, "evolution")
    report = inputs.create_report(spark, periods.CONTINUOUS_NAME)
    evolution_df = store_evolution(
        inputs.history(spark, data_dir, funds=funds), funds, report
    )
    return evolution_df.orderBy("fund", "trade_date")


def business_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each fund's net assets to a Monday-to-Friday calendar, interpolating gaps."""
    return forecast.business_day_fill(_load_net_assets(spark, data_dir))


def fund_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each fund's net assets ten business days ahead, with a 95% prediction interval."""
    return build_forecasts(_load_net_assets(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecasts with actuals for each fund's last ten business days."""
    return forecast.backtest(_load_net_assets(spark, data_dir))
