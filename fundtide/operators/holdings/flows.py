"""Client flows into, out of and between funds across consecutive observed months.

`positions` is scanned twice, so materialise it first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundtide.frames import aggregate, with_sql_columns
from fundtide.operators.graphs import page_rank
from fundtide.storage import checkpoint

# Placeholder source and target funds for flows that are not one-to-one switches.
FROM_OUTSIDE = "(IN)"
TO_OUTSIDE = "(OUT)"

_STEP = ["client_id", "from_month", "to_month"]
_ROUTE = ["from_fund", "to_fund"]


def _find_entries_and_exits(positions: DataFrame) -> DataFrame:
    """Return one row per fund a client exited (`is_exit`) or entered between two observed months.

    Each position is compared with all of its client's observed months, so only the funds that
    changed in the same step (pair of consecutive observed months) are grouped together.
    """
    # Spark sorts this aggregate's input, so keep one row per position instead of exploding months.
    client_months = aggregate(
        positions,
        ["client_id"],
        seen="sort_array(array_distinct(flatten(collect_set(months))))",
    )
    # Checkpoint to keep the aggregate out of the join stage, so Spark can split skewed partitions.
    joined = positions.join(checkpoint(client_months).hint("merge"), "client_id")
    partially_held = joined.filter("size(months) < size(seen)")
    steps = partially_held.selectExpr(
        "*", "explode(sequence(1, size(seen) - 1)) AS step"
    ).selectExpr(
        "client_id",
        "fund",
        "seen[step - 1] AS from_month",
        "seen[step] AS to_month",
        "array_contains(months, seen[step - 1]) AS is_exit",
        "array_contains(months, seen[step]) AS is_entry",
    )
    # Repartition by step so skew join optimisation can still apply to clients with many funds.
    return steps.filter("is_exit != is_entry").repartition(*_STEP)


def fund_flows(positions: DataFrame) -> DataFrame:
    """Return one row per client flow into, out of or between funds.

    Exactly one exit and one entry in the same step form a switch. Otherwise each exit goes to
    `(OUT)` and each entry comes from `(IN)`. A client's first appearance and final departure do
    not count as flows.
    """
    step_window = f"OVER (PARTITION BY {', '.join(_STEP)})"
    changes = with_sql_columns(
        _find_entries_and_exits(positions),
        is_switch=f"count_if(is_exit) {step_window} = 1 AND count_if(is_entry) {step_window} = 1",
        entered=f"max(if(is_entry, fund, NULL)) {step_window}",
    )
    return changes.filter("is_exit OR NOT is_switch").selectExpr(
        "client_id",
        f"if(is_exit, fund, '{FROM_OUTSIDE}') AS from_fund",
        f"CASE WHEN is_entry THEN fund WHEN is_switch THEN entered ELSE '{TO_OUTSIDE}' END to_fund",
        "from_month",
        "to_month",
    )


def flow_matrix(flows: DataFrame) -> DataFrame:
    """Count `fund_flows` rows per source and target fund, sorted by descending count."""
    return aggregate(flows, _ROUTE, count="count(*)").orderBy(desc("count"), *_ROUTE)


def switch_routes(positions: DataFrame) -> DataFrame:
    """Count one-to-one `switches` per source and target fund."""
    steps = aggregate(
        _find_entries_and_exits(positions),
        _STEP,
        from_fund="max(if(is_exit, fund, NULL))",
        to_fund="max(if(is_entry, fund, NULL))",
        is_switch="count_if(is_exit) = 1 AND count_if(is_entry) = 1",
    )
    return aggregate(steps.filter("is_switch"), _ROUTE, switches="count(*)")


def fund_flow_rank(routes: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score funds by weighted PageRank over the `switch_routes` graph."""
    edges = routes.selectExpr(
        "from_fund AS source", "to_fund AS target", "switches AS weight"
    )
    return page_rank(edges, damping).toDF(
        "fund", "switches_in", "switches_out", "score"
    )
