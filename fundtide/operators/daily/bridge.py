"""Decompose changes in a fund's net assets into investor flows and market effect."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns
from fundtide.functions.calendar import month_start

# A series has one row per day, so the date range bounds the size of each window partition.
_SERIES_PARTITION = "PARTITION BY fund, fund_code"
_OBSERVATION_EXPR = "nvl2(net_assets, struct(trade_date, net_assets), NULL)"


def asset_bridge(history: DataFrame) -> DataFrame:
    """Reconcile monthly net assets as opening + buys - sells + market effect = closing.

    Returns one row per fund, code and month with a net assets observation. The opening value is the
    series' previous closing value, regardless of gaps, or its first observation in the first month.
    Each trade is assigned to the month of the next observation on or after it, which avoids double
    counting.
    """
    observation_date = "nvl2(net_assets, trade_date, NULL)"
    daily = with_sql_columns(
        history.filter("fund IS NOT NULL"),
        month=month_start(
            f"min({observation_date}) OVER ({_SERIES_PARTITION} ORDER BY trade_date DESC)"
        ),
        is_open=f"trade_date > min({observation_date}) OVER ({_SERIES_PARTITION})",
    )
    monthly = aggregate(
        daily.filter("month IS NOT NULL"),
        ["fund", "fund_code", "month"],
        first=f"min({_OBSERVATION_EXPR})",
        closing=f"max({_OBSERVATION_EXPR})",
        buys="coalesce(sum(buys) FILTER (WHERE is_open), 0D)",
        sells="coalesce(sum(sells) FILTER (WHERE is_open), 0D)",
    )
    opening_expr = (
        f"coalesce(lag(closing) OVER ({_SERIES_PARTITION} ORDER BY month), first)"
    )
    return with_sql_columns(monthly, opening=opening_expr).selectExpr(
        "fund",
        "fund_code",
        "month",
        "opening.trade_date AS opening_date",
        "opening.net_assets AS opening_assets",
        "buys",
        "sells",
        "closing.net_assets - opening.net_assets - buys + sells AS market_effect",
        "closing.trade_date AS closing_date",
        "closing.net_assets AS closing_assets",
    )
