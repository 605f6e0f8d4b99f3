"""Funds per client, clients per fund, holder concentration and client profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtide.frames import (
    aggregate,
    with_sql_columns,
    with_sql_columns_no_pushdown,
    with_global_aggregates,
)
from fundtide.functions.calendar import calendar_months_between
from fundtide.functions.numbers import round_for_comparison
from fundtide.operators.holdings.balances import POSITION_KEY
from fundtide.storage import checkpoint


def funds_per_client(positions: DataFrame) -> DataFrame:
    """Count the distinct funds that each client has ever held."""
    return aggregate(positions, ["client_id"], num_funds="count(*)")


def funds_per_client_kpis(per_client: DataFrame) -> DataFrame:
    """Return the mean, median, mode, max and min of `funds_per_client`, one row per metric.

    Ties for the mode resolve to the smallest value. The metrics are computed from a histogram with
    at most sqrt(2n) rows for n positions.
    """
    kpis = aggregate(
        aggregate(per_client, ["num_funds"], clients="count(*)"),
        [],
        mean="sum(num_funds * clients) / sum(clients)",
        median="percentile(num_funds, 0.5, clients)",
        mode="double(min_by(num_funds, struct(-clients, num_funds)))",
        max="double(max(num_funds))",
        min="double(min(num_funds))",
    )
    return kpis.unpivot([], kpis.columns, "metric", "value")


def clients_with_most_funds(per_client: DataFrame) -> DataFrame:
    """Return all clients tied for the highest count in `funds_per_client`."""
    return (
        with_global_aggregates(per_client, most="max(num_funds)")
        .filter("num_funds = most")
        .drop("most")
    )


def clients_per_fund(positions: DataFrame) -> DataFrame:
    """Count the clients who have ever held each fund."""
    return aggregate(positions, ["fund"], unique_clients="count(*)")


def clients_per_fund_month(positions: DataFrame) -> DataFrame:
    """Count the clients who held each fund in each month."""
    monthly_positions = positions.selectExpr("explode(months) AS month", "fund")
    return aggregate(monthly_positions, ["month", "fund"], unique_clients="count(*)")


def fund_concentration(holdings: DataFrame) -> DataFrame:
    """Compute holder concentration per fund and snapshot date, using only positive balances.

    `herfindahl` is the sum of the holders' squared shares: 1 for a single holder, 1/n for n equal
    holders. Ties for the largest holder are broken by lowest client id.
    """
    fund_totals = aggregate(
        with_sql_columns_no_pushdown(
            holdings, balance=round_for_comparison("units")
        ).filter("balance > 0"),
        ["snapshot_date", "fund"],
        holders="count(*)",
        units="sum(balance)",
        largest="min(struct(-balance AS negated, client_id))",
        squares="sum(balance * balance)",
    )
    return with_sql_columns(
        fund_totals,
        largest_client_id="largest.client_id",
        largest_share="-largest.negated / units",
        herfindahl="squares / (units * units)",
    ).drop("largest", "squares")


def client_profiles(movements: DataFrame) -> DataFrame:
    """Compute each client's fund count, activity and recency as of the latest month.

    `quantity` counts funds and `frequency` counts rows not tagged `keep`. `recency_months` is the
    time since the client's last month with a balance, and `inactivity_months` is the time since
    their last row not tagged `keep`.
    """
    by_position = aggregate(
        movements,
        POSITION_KEY,
        moves="count_if(tag != 'keep')",
        last_seen="max(month)",
        last_moved="max(if(tag != 'keep', month, NULL))",
    )
    by_client = checkpoint(
        aggregate(
            by_position,
            ["client_id"],
            quantity="count(*)",
            frequency="sum(moves)",
            last_seen="max(last_seen)",
            last_moved="max(last_moved)",
        )
    )
    recency_expr = calendar_months_between("last_seen", "latest")
    return with_sql_columns(
        with_global_aggregates(by_client, latest="max(last_seen)"),
        recency_months=recency_expr,
        inactivity_months=calendar_months_between("last_moved", "latest"),
        is_current_client="last_seen = latest",
        months_since_churn=recency_expr,
    ).drop("last_seen", "last_moved", "latest")
