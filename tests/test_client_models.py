import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fundtide.operators.holdings import balances, estimates, suggestions
from fundtide.operators.holdings.churn_model import predict_churn
from fundtide.operators.holdings.segments import FEATURE_COLUMNS, segment_clients
from fundtide.queries import holdings, holdings_sql
from tests.building import holding_lines, random_holding_lines, table
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture(scope="module")
def book(large_data_dir):
    return run_sql(large_data_dir, holdings_sql.PREPARE_HOLDINGS).df()


@pytest.fixture(scope="module")
def as_of(book):
    return book.month.max() - pd.DateOffset(months=3)


def area_under_curve(scores, labels):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / positives / (len(labels) - positives)


def test_approx_client_counts_are_within_tolerance(spark, large_data_dir):
    sql = f"""SELECT month, fund, count(DISTINCT client_id)
              FROM ({holdings_sql.PREPARE_HOLDINGS}) GROUP BY CUBE (month, fund)"""
    exact = {row[:2]: row[2] for row in run_sql(large_data_dir, sql).fetchall()}
    actual = holdings.approx_client_counts(spark, large_data_dir).collect()
    assert {row[:2]: row[2] for row in actual} == pytest.approx(exact, rel=0.04, abs=1)


def test_approx_client_counts_ignore_duplicates_and_order(spark):
    lots = spark.range(50_000, numPartitions=1).selectExpr(
        "id AS client_id", "'A' AS fund", "DATE '2024-01-31' AS snapshot_date"
    )
    shuffled = lots.union(lots).repartition(5)
    assert_rows_equal(
        estimates.approx_client_counts(shuffled), estimates.approx_client_counts(lots)
    )


def test_approx_quartiles_are_within_rank_tolerance(spark, large_data_dir, book):
    actual = holdings.approx_unit_quantiles(spark, large_data_dir).collect()
    by_fund = book.groupby("fund").units
    assert len(actual) == by_fund.ngroups
    for fund, count, min_units, *quartiles, max_units in actual:
        units = np.sort(by_fund.get_group(fund))
        assert (count, min_units, max_units) == pytest.approx(
            (len(units), units[0], units[-1])
        )
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert units[min_rank - 1] - 1e-9 <= value <= units[max_rank - 1] + 1e-9


def test_churn_scores_outperform_fund_count_baseline(
    spark, large_data_dir, book, as_of
):
    scored = (
        holdings.churn_prediction(spark, large_data_dir)
        .toPandas()
        .set_index("client_id")
    )
    fund_counts = book[book.month == as_of].groupby("client_id").fund.nunique()
    retained_ids = book[book.month == book.month.max()].client_id
    assert sorted(scored.index) == sorted(fund_counts.index)
    assert (scored.has_left != scored.index.isin(retained_ids)).all()
    assert scored.churn_score.between(0, 1).all()
    baseline_auc = area_under_curve(-fund_counts[scored.index], scored.has_left)
    assert area_under_curve(scored.churn_score, scored.has_left) >= baseline_auc + 0.1
    assert scored.churn_score.mean() == pytest.approx(scored.has_left.mean(), rel=0.25)


def test_later_months_do_not_leak_into_churn_scores(spark, data_dir):
    df = holdings.prepare_holdings(spark, data_dir)
    altered_df = df.where("month <= '2025-09-01' OR units > 500")
    assert_rows_equal(
        predict_churn(altered_df).drop("has_left"), predict_churn(df).drop("has_left")
    )


def test_churn_prediction_without_training_data(spark):
    lines = [
        ("20240131", "1", "A", "1"),
        ("20240131", "2", "A", "1"),
        ("20240430", "2", "A", "0"),
    ]
    scored = predict_churn(balances.prepare_holdings(holding_lines(spark, lines)))
    assert_rows_equal(scored, [(1, 0.5, True), (2, 0.5, False)])


def test_segments_are_compact_and_converged(spark, data_dir):
    clients = holdings.client_segments(spark, data_dir).toPandas()
    log_features = np.log1p(clients[list(FEATURE_COLUMNS)])
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(clients.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(clients)), clients.segment - 1]
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.quantity.is_monotonic_increasing
    )
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.99
    assert assigned_distances.sum() <= 0.4 * (points**2).sum().sum()


@pytest.mark.parametrize("kinds", [0, 1, 3, 5, 6])
def test_segments_with_few_distinct_profiles(spark, kinds):
    frequencies = [*range(kinds), *[0] * (500 if kinds else 0)]
    schema = ", ".join(f"{name} BIGINT" for name in ("client_id", *FEATURE_COLUMNS))
    profiles = table(
        spark, schema, [(n, 1, f, 0, 0) for n, f in enumerate(frequencies)]
    )
    actual = (
        segment_clients(profiles).select("frequency", "segment").distinct().collect()
    )
    assert len(actual) == kinds
    assert {row.segment for row in actual} == set(range(1, min(kinds, 5) + 1))


def test_suggestions_outperform_popularity_baseline(spark, large_data_dir, book, as_of):
    train = book[book.month <= as_of]
    current = book[book.month == as_of]
    held_funds = train.groupby("client_id").fund.agg(set)
    future_funds = book[book.month > as_of].groupby("client_id").fund.agg(set)
    holder_counts = Counter(fund for funds in held_funds for fund in funds)
    popular_funds = sorted(
        set(current.fund), key=lambda fund: (-holder_counts[fund], fund)
    )

    actual = holdings.next_fund_suggestions(spark, large_data_dir).collect()
    by_client = {}
    for client, *suggestion in sorted(actual):
        by_client.setdefault(client, []).append(suggestion)
    assert by_client.keys() == set(current.client_id)
    hits = baseline_hits = 0
    for client, rows in by_client.items():
        ranks, funds, scores = zip(*rows)
        candidates = [fund for fund in popular_funds if fund not in held_funds[client]]
        assert ranks == (1, 2, 3) and scores[0] >= scores[1] >= scores[2]
        assert len(set(funds) & set(candidates)) == 3
        hits += bool(future_funds.get(client, set()) & set(funds))
        baseline_hits += bool(future_funds.get(client, set()) & set(candidates[:3]))
    assert hits > 1.3 * baseline_hits > 0


def test_rules_include_all_earlier_funds_regardless_of_support(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "_FUNDS_PER_TILE", 7)
    old_funds = [f"old {n}" for n in range(20)]
    new_funds = [f"new {n}" for n in range(10)]
    lines = [("20240131", "1", fund, "1") for fund in old_funds]
    lines += [("20240229", "1", fund, "1") for fund in old_funds + new_funds]
    positions = balances.list_positions(
        balances.clean_lots(holding_lines(spark, lines))
    )
    rules = suggestions.learn_rules(suggestions.hold_out_months(positions, 0))
    assert_rows_equal(
        rules, [(old, new, 0.05 / 10.5) for old in old_funds for new in new_funds]
    )


def test_suggestions_match_brute_force_ranking(spark):
    lines = random_holding_lines(9, 150)
    positions = balances.list_positions(
        balances.clean_lots(holding_lines(spark, lines))
    )
    train_df = suggestions.hold_out_months(positions, 1)
    rules = {row[:2]: row[2] for row in suggestions.learn_rules(train_df).collect()}
    rows = train_df.collect()
    holder_counts = Counter(row.fund for row in rows)
    expected = []
    for client in {row.client_id for row in rows if row.is_current}:
        held_funds = {row.fund for row in rows if row.client_id == client}
        scores = {
            fund: max(rules.get((held, fund), 0) for held in held_funds)
            + 0.1 * holder_counts[fund] / len(rows)
            for fund in {row.fund for row in rows if row.is_current} - held_funds
        }
        top_funds = sorted(
            scores, key=lambda fund: (-scores[fund], -holder_counts[fund], fund)
        )[:3]
        expected += [
            (client, rank, fund, scores[fund]) for rank, fund in enumerate(top_funds, 1)
        ]
    assert_rows_equal(suggestions.suggest_funds(positions, months_held_out=1), expected)

    truncated_df = holding_lines(spark, [line for line in lines if line[0] < "202405"])
    actual = suggestions.suggest_funds(
        balances.list_positions(balances.clean_lots(truncated_df))
    )
    assert_rows_equal(actual, expected)
