"""Recommend the funds that each client is most likely to add next.

The model is a table of sequential association rules (fund A -> fund B), learned from the order in
which clients added funds and from their one-to-one switches. A fund's score for a client is the
highest rule confidence from any fund they have held, plus a small popularity term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtide.frames import aggregate, with_sql_columns, with_global_aggregates
from fundtide.functions.calendar import month_start
from fundtide.joins import lookup
from fundtide.operators.holdings.flows import switch_routes
from fundtide.operators.ordering import add_row_number
from fundtide.operators.tiles import block_of
from fundtide.storage import checkpoint, stage

# Pseudocount added to the denominator to shrink the confidence of rules with few observations.
_SMOOTHING = 10
_POPULARITY_WEIGHT = 0.1
_FUNDS_PER_TILE = 256


def hold_out_months(positions: DataFrame, months: int) -> DataFrame:
    """Return positions as of `months` months before the latest month, with an `is_current` flag."""
    positions = stage(positions.select("client_id", "fund", "last_date", "months"))
    as_of_expr = f"add_months({month_start('max(last_date)')}, {-months:d})"
    return (
        with_global_aggregates(positions, as_of=as_of_expr)
        .filter("months[0] <= as_of")
        .selectExpr(
            "client_id",
            "fund",
            "filter(months, month -> month <= as_of) AS months",
            "array_contains(months, as_of) AS is_current",
        )
    )


def _compute_fund_transitions(history: DataFrame) -> DataFrame:
    """Pair each added fund with the funds from its client's previous month of additions.

    Each added fund has a total weight of one, split evenly across those pairs. The join is tiled
    to spread clients who add many funds at once across multiple tasks.
    """
    additions = history.selectExpr("client_id", "months[0] AS month", "fund")
    client_window = "OVER (PARTITION BY client_id ORDER BY month)"
    num_blocks_expr = f"int(ceil(count(*) / {_FUNDS_PER_TILE}))"
    addition_months = with_sql_columns(
        aggregate(
            additions, ["client_id", "month"], funds="count(*)", blocks=num_blocks_expr
        ),
        occasion=f"row_number() {client_window}",
        blocks_before=f"lag(blocks) {client_window}",
        blocks_after=f"lead(blocks) {client_window}",
    )
    sequenced = additions.join(
        checkpoint(addition_months).hint("merge"), ["client_id", "month"]
    )
    antecedents = sequenced.selectExpr(
        "client_id",
        "occasion + 1 AS occasion",
        f"{block_of('fund', 'blocks')} AS from_block",
        "explode(sequence(0, blocks_after - 1)) AS to_block",
        "fund AS from_fund",
        "1 / funds AS cases",
    )
    consequents = sequenced.selectExpr(
        "client_id",
        "occasion",
        "explode(sequence(0, blocks_before - 1)) AS from_block",
        f"{block_of('fund', 'blocks')} AS to_block",
        "fund AS to_fund",
    )
    join_keys = ["client_id", "occasion", "from_block", "to_block"]
    return antecedents.join(consequents.hint("merge"), join_keys).select(
        "from_fund", "to_fund", "cases"
    )


def learn_rules(history: DataFrame) -> DataFrame:
    """Compute the smoothed `confidence` of each `from_fund` -> `to_fund` rule."""
    transitions = _compute_fund_transitions(history).union(switch_routes(history))
    pair_counts = checkpoint(
        aggregate(transitions, ["from_fund", "to_fund"], cases="sum(cases)")
    )
    totals = aggregate(pair_counts, ["from_fund"], total="sum(cases)")
    return pair_counts.join(lookup(totals), "from_fund").selectExpr(
        "from_fund", "to_fund", f"cases / (total + {_SMOOTHING}) AS confidence"
    )


def _rank_available_funds(history: DataFrame) -> DataFrame:
    """Return the currently held funds with their `popularity` and popularity rank (`place`)."""
    fund_counts = aggregate(
        history, ["fund"], clients="count(*)", is_offered="bool_or(is_current)"
    )
    available_counts = with_global_aggregates(
        checkpoint(fund_counts), total="sum(clients)"
    ).filter("is_offered")
    available_funds = available_counts.selectExpr(
        "fund", "clients / total AS popularity"
    )
    return add_row_number(
        available_funds, [available_funds.popularity.desc(), "fund"], "place"
    )


def _score_sql(confidence: str) -> str:
    # Round so that floating-point summation order cannot break ties between equal scores.
    return f"round({confidence} + {_POPULARITY_WEIGHT}D * popularity, 12)"


def _generate_candidates(
    history: DataFrame, available_funds: DataFrame, count: int
) -> DataFrame:
    """Return each client's candidate funds, as their `place` and highest rule `confidence`.

    Only previously held funds are excluded, so the top `count` are always among the top
    `funds held + count` rules of some held fund, or the same number of most popular funds.
    Pruning to these candidates therefore does not change the result.
    """
    all_clients = aggregate(
        history, ["client_id"], held="count(*)", is_current="bool_or(is_current)"
    )
    current_clients = checkpoint(all_clients.filter("is_current")).hint("merge")
    portfolios = history.select("client_id", "fund").join(current_clients, "client_id")

    rules = learn_rules(history).join(
        available_funds.withColumnRenamed("fund", "to_fund"), "to_fund"
    )
    rule_rank_expr = f"row_number() OVER (PARTITION BY from_fund ORDER BY {_score_sql('confidence')} DESC, place)"
    rules = checkpoint(
        rules.selectExpr(
            "from_fund AS fund", f"{rule_rank_expr} turn", "place", "confidence"
        )
    )
    rule_counts = lookup(aggregate(rules, ["fund"], rules="count(*)"))
    rule_keys = portfolios.join(rule_counts, "fund").selectExpr(
        "client_id",
        "fund",
        f"explode(sequence(1L, least(rules, held + {count:d}))) AS turn",
    )
    rule_candidates = rule_keys.join(lookup(rules), ["fund", "turn"]).select(
        "client_id", "place", "confidence"
    )
    popular_candidates = current_clients.selectExpr(
        "client_id", f"explode(sequence(1L, held + {count:d}))", "0D"
    )
    exclusions = portfolios.join(available_funds, "fund").selectExpr(
        "client_id", "place", "NULL"
    )
    candidates = aggregate(
        rule_candidates.union(popular_candidates).union(exclusions),
        ["client_id", "place"],
        confidence="max(confidence)",
        is_held="bool_or(confidence IS NULL)",
    )
    return candidates.filter("NOT is_held")


def suggest_funds(
    positions: DataFrame, count: int = 3, months_held_out: int = 0
) -> DataFrame:
    """Return the top `count` available funds that each current client has never held.

    Set `months_held_out` to generate suggestions as of that many months ago, for backtesting
    against the later months.
    """
    history = hold_out_months(positions, months_held_out)
    available_funds = lookup(_rank_available_funds(history))
    candidates = _generate_candidates(history, available_funds, count).join(
        available_funds, "place"
    )
    scored = with_sql_columns(candidates, score=_score_sql("confidence"))
    rank_expr = "row_number() OVER (PARTITION BY client_id ORDER BY score DESC, place)"
    ranked = scored.selectExpr("client_id", f"{rank_expr} AS rank", "fund", "score")
    return ranked.filter(f"rank <= {count}")
