"""Client acquisition, retention and churn metrics.

Attrition is defined in three ways. A *client churns* by selling and never appearing again.
A *position churns* in the month of its last row, regardless of that row's tag. A client *lapses*
by being absent for one calendar month, even if they return later.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from fundtide.frames import aggregate, with_sql_columns, with_global_aggregates
from fundtide.functions.calendar import month_start, calendar_months_between
from fundtide.functions.numbers import round_for_comparison, percent
from fundtide.operators.holdings.movements import (
    POSITION_WINDOW,
    DEFAULT_CUTOFF,
    TAGS,
    with_adjacent_snapshots,
    opens_with_buy,
    tag_linked_snapshots,
)
from fundtide.storage import checkpoint


def churn_by_month(movements: DataFrame) -> DataFrame:
    """Count active and churned clients per month. Churned clients sold on their last seen date."""
    clients = aggregate(
        movements,
        ["client_id"],
        months="collect_set(month)",
        last_month="max(month)",
        left_by_selling="max(snapshot_date) <=> max(if(tag = 'sell', snapshot_date, NULL))",
    )
    counts = aggregate(
        clients.selectExpr("explode(months) AS month", "last_month", "left_by_selling"),
        ["month"],
        active_clients="count(*)",
        clients_churn="count_if(left_by_selling AND month = last_month)",
    )
    return with_sql_columns(
        counts, churn_rate_pct=percent("clients_churn", "active_clients")
    )


def churn_by_fund_month(positions: DataFrame) -> DataFrame:
    """Count holders per fund and month, and those appearing in the fund for the last time.

    The latest month is included, so its churn rate is always 100%.
    """
    counts = aggregate(
        positions.selectExpr("explode(months) AS month", "fund", "last_date"),
        ["month", "fund"],
        clients_with_fund="count(*)",
        clients_churn_fund=f"count_if(month = {month_start('last_date')})",
    )
    return with_sql_columns(
        counts, churn_rate_fund_pct=percent("clients_churn_fund", "clients_with_fund")
    )


def retention_by_fund_month(positions: DataFrame) -> DataFrame:
    """Count holders per fund and month, and those with a later snapshot, even in the same month."""
    with_penultimate_date = with_sql_columns(
        positions, last_followed="try_element_at(dates, -2)"
    )
    counts = aggregate(
        with_penultimate_date.selectExpr(
            "explode(months) AS month", "fund", "last_followed"
        ),
        ["month", "fund"],
        clients_t="count(*)",
        clients_t_continue="count_if(month <= last_followed)",
    )
    return with_sql_columns(
        counts, retention_rate_pct=percent("clients_t_continue", "clients_t")
    )


def was_bought(cutoff: date) -> str:
    """Return a SQL predicate for whether a row of `positions` starts with a buy."""
    return opens_with_buy("first_date", "last_date > first_date", cutoff)


def list_buys(positions: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Return the positions that start with a buy, adding the `month` of the buy."""
    return with_sql_columns(
        positions.filter(was_bought(cutoff)), month=month_start("first_date")
    )


def acquisition_by_month(buys: DataFrame) -> DataFrame:
    """Count distinct buyers per month, including existing clients who add a fund."""
    return aggregate(buys, ["month"], clients_buy="count(DISTINCT client_id)")


def acquisition_by_fund_month(buys: DataFrame) -> DataFrame:
    """Count buyers per fund and month."""
    return aggregate(buys, ["month", "fund"], clients_buy="count(*)")


def top_acquisition_funds(buys: DataFrame) -> DataFrame:
    """Return all funds with at least one buy, sorted by descending buyer count."""
    buyer_counts = aggregate(buys, ["fund"], unique_buyers="count(*)")
    return buyer_counts.orderBy(desc("unique_buyers"), "fund")


def _collect_active_months(holdings: DataFrame) -> DataFrame:
    months_expr = f"sort_array(collect_set({month_start('snapshot_date')}))"
    return aggregate(holdings, ["client_id"], months=months_expr)


def client_base_by_month(holdings: DataFrame) -> DataFrame:
    """Count new, continuing, returning and newly lapsed clients per month."""
    active_months = _collect_active_months(holdings).selectExpr(
        "months", "posexplode(months) AS (place, month)"
    )
    events = active_months.selectExpr("""stack(2,
            month,
            CASE WHEN place = 0 THEN 'new'
                 WHEN months[place - 1] = add_months(month, -1) THEN 'continuing'
                 ELSE 'returning' END,
            add_months(month, 1),
            if(get(months, place + 1) <=> add_months(month, 1), NULL, 'lapsed')
        ) AS (month, state)""")
    states = ("new", "continuing", "returning", "lapsed")
    count_exprs = {
        f"{state}_clients": f"count_if(state = '{state}')" for state in states
    }
    by_month = aggregate(
        events, ["month"], active_clients="count_if(state != 'lapsed')", **count_exprs
    )
    return by_month.filter("active_clients > 0")


def cohort_retention(holdings: DataFrame) -> DataFrame:
    """Return the retention rate of each monthly cohort for every month up to the latest."""
    active_months = _collect_active_months(holdings).selectExpr(
        "months[0] AS cohort_month", "explode(months) AS month"
    )
    counts = aggregate(active_months, ["cohort_month", "month"], clients="count(*)")
    cohorts = checkpoint(
        aggregate(
            counts,
            ["cohort_month"],
            clients_in="map_from_entries(collect_list(struct(month, clients)))",
            last_month="max(month)",
        )
    )
    cohort_periods = with_global_aggregates(
        cohorts, latest="max(last_month)"
    ).selectExpr(
        "cohort_month",
        "clients_in",
        f"explode(sequence(0L, {calendar_months_between('cohort_month', 'latest')})) AS months_since",
    )
    period_counts = with_sql_columns(
        cohort_periods,
        cohort_clients="clients_in[cohort_month]",
        active_clients="coalesce(clients_in[add_months(cohort_month, months_since)], 0)",
    ).drop("clients_in")
    return with_sql_columns(
        period_counts, retention_pct=percent("active_clients", "cohort_clients")
    )


def position_survival(positions: DataFrame, cutoff: date = DEFAULT_CUTOFF) -> DataFrame:
    """Estimate the share of each fund's positions that last beyond `months_held` (Kaplan-Meier).

    Unlike in `churn_by_fund_month`, positions in the latest month are right-censored rather than
    churned: they are only `at_risk` for the months they are known to have survived. Positions that
    existed at the cutoff have an unknown age and are excluded. The result has one row per fund and
    duration at which at least one position `closed`.
    """
    durations = with_sql_columns(
        positions,
        months_held=f"{calendar_months_between('first_date', 'last_date')} + 1",
        last_month=month_start("last_date"),
        has_age=f"first_date > DATE '{cutoff}'",
    )
    durations = checkpoint(
        aggregate(
            durations, ["fund", "months_held", "last_month", "has_age"], size="count(*)"
        )
    )
    by_duration = aggregate(
        with_global_aggregates(durations, latest="max(last_month)").filter("has_age"),
        ["fund", "months_held"],
        size="sum(size)",
        closed="sum(if(last_month < latest, size, 0))",
    )
    survivors_expr = (
        "sum(size) OVER (PARTITION BY fund ORDER BY months_held DESC) - size"
    )
    risk_table = by_duration.selectExpr(
        "fund", "months_held", f"{survivors_expr} + closed AS at_risk", "closed"
    )
    survival_expr = "exp(sum(ln(1 - closed / at_risk)) OVER (PARTITION BY fund ORDER BY months_held))"
    return with_sql_columns(
        risk_table.filter("closed > 0"),
        survival=f"if(closed = at_risk, 0D, {survival_expr})",
    )


def build_fund_month_dashboard(
    holdings: DataFrame, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Summarise holders, tag counts, unit changes, churn and retention per month and fund."""
    snapshots = with_sql_columns(
        with_adjacent_snapshots(holdings),
        previous_month=f"lag(month) {POSITION_WINDOW}",
    )
    change_expr = round_for_comparison("units - coalesce(previous_units, 0)")
    # Flag each position's first row of the month so that its client is counted only once.
    tagged = with_sql_columns(
        tag_linked_snapshots(snapshots, cutoff),
        opens_month="NOT (month <=> previous_month)",
        change=f"if(units = previous_units, 0D, {change_expr})",
    )
    holders_expr = "count_if(opens_month)"
    return aggregate(
        tagged,
        ["month", "fund"],
        holders=holders_expr,
        **{f"{tag}_rows": f"count_if(tag = '{tag}')" for tag in TAGS},
        units_added="sum(greatest(change, 0D))",
        units_removed="sum(greatest(0D - change, 0D))",
        churn_rate_fund_pct=percent("count_if(next_date IS NULL)", holders_expr),
        retention_rate_pct=percent(
            "count_if(opens_month AND next_date IS NOT NULL)", holders_expr
        ),
    )
