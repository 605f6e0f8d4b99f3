"""Reports that join the daily fund history with client holdings on exact fund name."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from fundtide.frames import (
    aggregate,
    with_sql_columns,
    repartition_by_row_count,
    with_global_aggregates,
)
from fundtide.functions.calendar import month_start
from fundtide.functions.numbers import round_for_comparison
from fundtide.functions.parsing import strip
from fundtide.joins import lookup
from fundtide.operators.daily.correlation import ReturnSeries, correlate_listed
from fundtide.operators.daily.history import KEY_COLUMNS
from fundtide.operators.daily.outliers import outliers_by_fund
from fundtide.operators.daily.statistics import fund_statistics
from fundtide.operators.holdings.balances import POSITION_KEY, sum_lots
from fundtide.operators.holdings.movements import POSITION_WINDOW, DEFAULT_CUTOFF
from fundtide.operators.holdings.retention import was_bought
from fundtide.storage import checkpoint, stage


def _summarise_trading(history: DataFrame) -> DataFrame:
    history = checkpoint(history.select("fund", "net_assets", "buys", "sells", "pct"))
    outlier_counts = aggregate(
        outliers_by_fund(history), ["fund"], outlier_rows="count(*)"
    )
    fund_stats = fund_statistics(history).select(
        "fund", "net_assets_mean", "buys_sum", "sells_sum"
    )
    return fund_stats.join(outlier_counts, "fund", "left").fillna(0, "outlier_rows")


def _summarise_clients(positions: DataFrame, cutoff: date) -> DataFrame:
    by_last_month = checkpoint(
        aggregate(
            with_sql_columns(positions, last_month=month_start("last_date")),
            ["fund", "last_month"],
            clients="count(*)",
            buyers=f"count_if({was_bought(cutoff)})",
        )
    )
    return aggregate(
        with_global_aggregates(by_last_month, latest="max(last_month)"),
        ["fund"],
        unique_clients="sum(clients)",
        unique_buyers="sum(buyers)",
        current_clients="sum(if(last_month = latest, clients, 0))",
    )


def fund_scorecard(
    history: DataFrame, positions: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each fund's mean net assets, trading totals, outlier count and client counts.

    Daily metrics are null for funds with no history. Client counts are 0 for funds with no
    holdings.
    """
    client_counts = _summarise_clients(positions, cutoff)
    return (
        _summarise_trading(history)
        .join(client_counts, "fund", "full")
        .fillna(0, client_counts.columns[1:])
    )


def switch_correlation(routes: DataFrame, series: ReturnSeries) -> DataFrame:
    """Add the reverse switch count and the funds' correlation to each row of `switch_routes`."""
    canonical_routes = with_sql_columns(
        routes,
        fund_1="greatest(from_fund, to_fund)",
        fund_2="least(from_fund, to_fund)",
    )
    pairs = checkpoint(
        aggregate(
            canonical_routes,
            ["fund_1", "fund_2"],
            forth="sum(if(from_fund = fund_1, switches, 0))",
            back="sum(if(from_fund = fund_2, switches, 0))",
        )
    )
    correlations = correlate_listed(series, pairs).hint("merge")
    directed_routes = pairs.join(correlations, ["fund_1", "fund_2"], "left").selectExpr(
        "stack(2, fund_1, fund_2, forth, back, fund_2, fund_1, back, forth) "
        "AS (from_fund, to_fund, switches, reverse_switches)",
        "coalesce(shared_days, 0) AS shared_days",
        "correlation",
    )
    return directed_routes.filter("switches > 0")


def fund_name_variants(history: DataFrame, positions: DataFrame) -> DataFrame:
    """Find fund names that differ only in case, surrounding whitespace or Unicode form.

    All reports match names exactly, so each variant is treated as a separate fund. `usual_name` is
    the variant in each group with the highest combined count of daily rows and clients.
    """
    occurrences = history.selectExpr("fund", "1 AS is_daily").union(
        positions.selectExpr("fund", "0")
    )
    name_counts = checkpoint(
        aggregate(
            occurrences.dropna(),
            ["fund"],
            daily_rows="sum(is_daily)",
            clients="sum(1 - is_daily)",
        )
    )
    normalised = with_sql_columns(
        name_counts, spelling=f"collate({strip('fund')}, 'UNICODE_CI')"
    )
    groups = aggregate(
        normalised,
        ["spelling"],
        usual_name="min(struct(-(daily_rows + clients), fund)).fund",
        variants="count(*)",
    )
    variants = normalised.join(groups.filter("variants > 1"), "spelling")
    return variants.select("fund", "usual_name", "daily_rows", "clients")


def _compute_monthly_changes(lots: DataFrame) -> DataFrame:
    """Compute the month-over-month `change` in each position's closing balance.

    `now` is the month's closing balance and `before` is that of the previous calendar month.

    All steps reuse a single shuffle by position. Lots are summed before sorting, so a task holds at
    most one row per position and date. `lots` is counted first, so it should be materialised.
    """
    # Each lot yields up to two rows: one for its own month, and one for the next month if the
    # position has no balance then.
    by_position = repartition_by_row_count(lots, 2 * lots.count(), *POSITION_KEY)
    balances = with_sql_columns(
        sum_lots(by_position), later=f"lead(month) {POSITION_WINDOW}"
    )
    is_consecutive = f"lag(month) {POSITION_WINDOW} = add_months(month, -1)"
    closing_balances = with_sql_columns(
        balances.filter("later IS DISTINCT FROM month"),
        earlier_units=f"if({is_consecutive}, lag(units) {POSITION_WINDOW}, NULL)",
        gone_in="nullif(add_months(month, 1), later)",
    )
    balance_pairs = closing_balances.selectExpr(
        *POSITION_KEY,
        "stack(2, month, units, earlier_units, gone_in, NULL, units) AS (month, now, before)",
    ).filter("month IS NOT NULL")
    return with_sql_columns(
        balance_pairs,
        change=round_for_comparison("coalesce(now, 0D) - coalesce(before, 0D)"),
    )


def _mover_aggregates_sql(condition: str) -> str:
    """Build SQL for the count, total change and largest mover among rows matching `condition`."""
    return (
        f"struct(count_if({condition}) AS movers, sum(if({condition}, change, 0D)) AS moved_units, "
        f"min(struct(-abs(change), client_id, change)) FILTER (WHERE {condition}) AS top)"
    )


def attribute_outliers(outliers: DataFrame, lots: DataFrame) -> DataFrame:
    """Attribute each outlier to the clients whose balance moved in its `direction` that month.

    For each row of `outliers_by_fund`, returns the number of such clients, their total change, and
    the id and change of the largest mover, with ties broken by lowest id. All four are null unless
    the fund has balances in both that month and the previous one.
    """
    outlier_days = checkpoint(
        outliers.selectExpr(
            *KEY_COLUMNS,
            "pct",
            "if(pct > upper_bound, 'up', 'down') AS direction",
            f"{month_start('trade_date')} AS month",
        )
    )
    required_months = outlier_days.selectExpr(
        "fund", "explode(array(month, add_months(month, -1))) AS month"
    )
    months_by_fund = aggregate(required_months, ["fund"], months="collect_set(month)")
    # Replace fund names with a surrogate key, as the name would be half of each shuffled row.
    fund_lookup = lookup(
        with_sql_columns(months_by_fund, number="monotonically_increasing_id()")
    )
    relevant_lots = lots.join(fund_lookup, "fund").filter(
        f"array_contains(months, {month_start('snapshot_date')})"
    )
    staged_lots = stage(
        relevant_lots.selectExpr(
            "client_id", "number AS fund", "snapshot_date", "units"
        )
    )
    movers = aggregate(
        _compute_monthly_changes(staged_lots).withColumnRenamed("fund", "number"),
        ["number", "month"],
        up=_mover_aggregates_sql("change > 0"),
        down=_mover_aggregates_sql("change < 0"),
        is_known="count(now) > 0 AND count(before) > 0",
    )
    keyed_outliers = outlier_days.join(fund_lookup.drop("months"), "fund", "left")
    joined = keyed_outliers.join(
        lookup(movers.filter("is_known")), ["number", "month"], "left"
    )
    return with_sql_columns(
        joined, same_way="if(direction = 'up', up, down)"
    ).selectExpr(
        *KEY_COLUMNS,
        "pct",
        "direction",
        "same_way.movers",
        "same_way.moved_units",
        "same_way.top.client_id AS top_client_id",
        "same_way.top.change AS top_client_change",
    )
