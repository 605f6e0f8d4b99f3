"""Daily history for the funds that users request by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fundtide.joins import lookup

_DISPLAY_MEASURES = ("net_assets", "buys", "sells", "pct", "net_inflow", "net_outflow")


def get_requested_funds(requests: DataFrame, kind: str) -> DataFrame:
    """Return a lookup table of the distinct funds requested for `evolution` or `forecast`."""
    return lookup(
        requests.filter(col("kind") == kind).select("fund").dropna().distinct()
    )


def filter_funds(history: DataFrame, funds: DataFrame) -> DataFrame:
    """Filter the history to the given funds. Names must match exactly."""
    return history.join(funds, "fund", "left_semi")


def find_missing_funds(funds: DataFrame, df: DataFrame) -> DataFrame:
    """Return the funds that have no rows in `df`."""
    return funds.join(df.select("fund").distinct(), "fund", "left_anti")


def fund_evolution(history: DataFrame, funds: DataFrame) -> DataFrame:
    """Return the daily measures of the given funds, ordered by fund and date."""
    measures = [name for name in _DISPLAY_MEASURES if name in history.columns]
    fund_history = filter_funds(history, funds).select("trade_date", "fund", *measures)
    return fund_history.orderBy("fund", "trade_date")
