"""Point-in-time churn and acquisition metrics as of each delivery month.

Recomputing the report would take one full run per month. Instead, each delivery is converted to
position-level deltas, then to deltas in each client's contribution to the counts, and these are
summed cumulatively up to each month. Every window runs on data already aggregated by date and
delivery month, so partition size is bounded by the number of those dates and months.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from fundtide.frames import aggregate, with_sql_columns, repartition_by_row_count
from fundtide.functions.calendar import month_start, to_utc_date
from fundtide.functions.numbers import percent
from fundtide.operators.holdings.balances import POSITION_KEY, SNAPSHOT_KEY, clean_lots
from fundtide.operators.holdings.movements import (
    DEFAULT_CUTOFF,
    opens_with_buy,
    tag_linked_snapshots,
)

CLIENT_COUNT_COLUMNS = ("active_clients", "clients_buy", "clients_churn")


def _cumulative_window_sql(*partition_keys: str) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY delivered, day)"


def _compute_position_deltas(
    lots: DataFrame, row_count: int, cutoff: date
) -> DataFrame:
    """Compute deltas in `buys` and last-row `sells` per client, snapshot `day` and delivery."""
    lots = repartition_by_row_count(lots, row_count, *POSITION_KEY)
    deliveries = aggregate(lots, [*SNAPSHOT_KEY, "delivered"], units="sum(units)")
    position_window = _cumulative_window_sql("client_id", "fund")
    balance_expr = f"sum(units) {_cumulative_window_sql('client_id', 'fund', 'day')}"
    df = with_sql_columns(deliveries, day="snapshot_date")
    df = with_sql_columns(
        df, version=f"struct(day, delivered, {balance_expr} AS units)"
    )
    df = with_sql_columns(
        df,
        latest=f"max(version) {position_window}",
        first_day=f"min(day) {position_window}",
    )
    # Compare each version with the previous latest: the earlier day may now be the penultimate one.
    df = with_sql_columns(df, rival=f"lag(latest) {position_window}")
    penultimate_expr = (
        f"max(if(rival.day != day, least(rival, version), NULL)) {position_window}"
    )
    latest_snapshots = with_sql_columns(
        with_sql_columns(df, runner_up=penultimate_expr),
        snapshot_date="latest.day",
        units="latest.units",
        previous_units="runner_up.units",
        next_date="date(NULL)",
    )
    is_buy = opens_with_buy("first_day", "latest.day > first_day", cutoff)
    states = with_sql_columns(
        tag_linked_snapshots(latest_snapshots, cutoff),
        sold="if(tag = 'sell', snapshot_date, NULL)",
        bought=f"if({is_buy}, first_day, NULL)",
    )
    states = with_sql_columns(
        states,
        was_sold=f"lag(sold) {position_window}",
        was_bought=f"lag(bought) {position_window}",
    )
    events = states.selectExpr(
        "client_id",
        "delivered",
        """stack(5,
            day, 0, 0, false,
            bought, 1, 0, bought <=> was_bought, was_bought, -1, 0, bought <=> was_bought,
            sold, 0, 1, sold <=> was_sold, was_sold, 0, -1, sold <=> was_sold
        ) AS (day, buys, sells, cancels)""",
    )
    events = events.filter("day IS NOT NULL AND NOT cancels").drop("cancels")
    group_keys = ["client_id", "day", "delivered"]
    events = repartition_by_row_count(events, row_count, *group_keys)
    return aggregate(events, group_keys, buys="sum(buys)", sells="sum(sells)")


def _compute_count_deltas(position_deltas: DataFrame, row_count: int) -> DataFrame:
    """Compute the deltas in `CLIENT_COUNT_COLUMNS` per delivery and month."""
    client_window = _cumulative_window_sql("client_id")
    month_window = _cumulative_window_sql("client_id", "month")
    df = with_sql_columns(
        repartition_by_row_count(position_deltas, row_count, "client_id"),
        month=month_start("day"),
    )
    df = with_sql_columns(
        df,
        active=f"int(row_number() {month_window} = 1)",
        all_buys=f"sum(buys) {month_window}",
        all_sells=f"sum(sells) {_cumulative_window_sql('client_id', 'day')}",
    )
    df = with_sql_columns(
        df, latest=f"max(struct(day, delivered, all_sells)) {client_window}"
    )
    df = with_sql_columns(
        df, gone=f"if(latest.all_sells > 0, {month_start('latest.day')}, NULL)"
    )
    events = with_sql_columns(df, was_gone=f"lag(gone) {client_window}").selectExpr(
        "delivered",
        "stack(3, month, active, int(all_buys > 0) - int(all_buys - buys > 0), 0, "
        f"gone, 0, 0, 1, was_gone, 0, 0, -1) AS (month, {', '.join(CLIENT_COUNT_COLUMNS)})",
    )
    sum_exprs = {name: f"sum({name})" for name in CLIENT_COUNT_COLUMNS}
    return aggregate(
        events.filter("month IS NOT NULL"), ["delivered", "month"], **sum_exprs
    )


def compute_revisions(lines: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Count active, buying and churned clients per `month` as of the end of each `as_of_month`.

    The as-of months are the UTC months in which any line was delivered. `status` indicates whether
    the counts are `new`, `revised` or `unchanged` since the previous as-of month.
    """
    lines = with_sql_columns(lines, delivered=month_start(to_utc_date("delivered_at")))
    lots = clean_lots(lines, "delivered")
    row_count = lines.count()
    count_deltas = _compute_count_deltas(
        _compute_position_deltas(lots, row_count, cutoff), row_count
    )
    delivery_months = lines.selectExpr("collect_set(delivered)").scalar()
    as_of_deltas = count_deltas.withColumn("months", delivery_months).withColumn(
        "as_of_month", explode("months")
    )
    sum_exprs = {name: f"sum({name})" for name in CLIENT_COUNT_COLUMNS}
    as_of_counts = aggregate(
        as_of_deltas.filter("delivered <= as_of_month"),
        ["as_of_month", "month"],
        **sum_exprs,
    )
    current_counts = f"struct({', '.join(CLIENT_COUNT_COLUMNS)})"
    previous_counts = (
        f"lag({current_counts}) OVER (PARTITION BY month ORDER BY as_of_month)"
    )
    return with_sql_columns(
        as_of_counts,
        churn_rate_pct=percent("clients_churn", "active_clients"),
        status=f"nvl2({previous_counts}, if({previous_counts} = {current_counts}, 'unchanged', 'revised'), 'new')",
    )
