"""Infer trades from balance changes between snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundtide.frames import with_sql_columns
from fundtide.functions.numbers import approx_equal
from fundtide.operators.holdings.balances import SNAPSHOT_KEY, sum_lots

# Date of the earliest snapshot. Positions that existed by then have an unknown opening date.
DEFAULT_CUTOFF = date(2023, 11, 30)
TAGS = ("buy", "increase", "reduce", "sell", "keep")
MOVEMENT_COLUMNS = (*SNAPSHOT_KEY, "units", "month", "tag")

# Holdings have one row per position and date, so partition size is bounded by the number of dates.
POSITION_WINDOW = "OVER (PARTITION BY client_id, fund ORDER BY snapshot_date)"


def with_adjacent_snapshots(holdings: DataFrame) -> DataFrame:
    """Add `previous_units` and `next_date` within each position, regardless of date gaps."""
    return with_sql_columns(
        holdings,
        previous_units=f"lag(units) {POSITION_WINDOW}",
        next_date=f"lead(snapshot_date) {POSITION_WINDOW}",
    )


def opens_with_buy(first_date: str, has_later_snapshot: str, cutoff: date) -> str:
    """Return a SQL predicate for whether a position's first row is a buy.

    The first row is a buy unless it is the position's only row and falls on or before the cutoff,
    in which case the position is treated as being closed.
    """
    return f"({first_date} > DATE '{cutoff}' OR {has_later_snapshot})"


def tag_linked_snapshots(
    snapshots: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Add the `tag` column to rows that have `previous_units` and `next_date`."""
    is_buy = opens_with_buy("snapshot_date", "next_date IS NOT NULL", cutoff)
    return with_sql_columns(
        snapshots,
        tag=f"""CASE
            WHEN previous_units IS NULL THEN if({is_buy}, 'buy', 'sell')
            WHEN {approx_equal('units', 'previous_units')} THEN 'keep'
            WHEN units > previous_units THEN 'increase'
            WHEN next_date IS NULL OR {approx_equal('units', '0')} THEN 'sell'
            ELSE 'reduce' END""",
    )


def tag_movements(holdings: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Tag each balance as buy, increase, reduce, sell or keep.

    A sell is a decrease to zero, or any decrease on a position's last row. A position that simply
    stops appearing is not tagged as a sell, and one that reappears is not tagged as a second buy.
    """
    return tag_linked_snapshots(with_adjacent_snapshots(holdings), cutoff).select(
        *MOVEMENT_COLUMNS
    )


def get_first_snapshots(
    holdings: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the tagged first row of each position that already existed at the cutoff.

    Rows after the cutoff are collapsed into one per position, since only their existence matters.
    Accepts either lots or holdings.
    """
    collapsed = sum_lots(
        with_sql_columns(
            holdings, snapshot_date=f"least(snapshot_date, DATE '{cutoff}' + 1)"
        )
    )
    is_initial_row = f"previous_units IS NULL AND snapshot_date <= DATE '{cutoff}'"
    return tag_linked_snapshots(
        with_adjacent_snapshots(collapsed).filter(is_initial_row), cutoff
    ).select(*MOVEMENT_COLUMNS)
