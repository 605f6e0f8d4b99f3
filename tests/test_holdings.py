"""Tests for the holdings operators on a five-client dataset with hand-computed results."""

import statistics
from datetime import date

import pytest

from fundtide.operators import combined
from fundtide.operators.holdings import (
    balances,
    clients,
    family,
    flows,
    portfolios,
    retention,
)
from fundtide.operators.holdings.movements import get_first_snapshots, tag_movements
from tests.building import holding_lines, table
from tests.comparing import assert_rows_equal

NOV = date(2023, 11, 1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
FEB = date(2024, 2, 1)

# Synthetic test data. The last four lines are malformed.
LINES = [
    ("20231130", "1", "BPI A", "10"),
    ("20231231", "1.0", "BPI A", "15"),
    ("20240131", "001", "BPI A", "12"),
    ("20240229", " 1 ", "BPI A", "12"),
    ("20231130", "2", "B", "5"),
    ("20231231", "3", "\tB\xa0", "2,5"),
    ("20231231", "3", "B", "1,5"),
    ("20240131", "3", "bpi C", "4"),
    ("20240229", "3", "bpi C", "0"),
    ("20231231", "4", "BPI A", "8"),
    ("20231231", "4", "B", "3"),
    ("20240131", "4", "BPI A", "6"),
    ("20231231", "5", "B", "7"),
    ("20240229", "5", "B", "7"),
    ("20240229", "5", "BPI A", "1"),
    ("20240230", "x", None, "abc"),
    ("20240131", "x", " ", "abc"),
    ("20240131", "x", "B", "abc"),
    ("20240131", "6.5", "B", "1"),
]


def make_holdings(spark, lines):
    return balances.prepare_holdings(holding_lines(spark, lines))


@pytest.fixture
def holdings(spark):
    return make_holdings(spark, LINES)


@pytest.fixture
def positions(holdings):
    return balances.list_positions(holdings)


def collect_tags(movements):
    return " ".join(
        row.tag for row in movements.orderBy(*balances.SNAPSHOT_KEY).collect()
    )


def test_lots_are_summed_and_invalid_lines_are_rejected(spark, holdings):
    assert holdings.count() == 14
    assert holdings.filter("client_id = 3 AND fund = 'B'").first().units == 4
    reasons = ["bad_date", "bad_fund", "bad_units", "bad_client"]
    rejected = [(*line, reason) for line, reason in zip(LINES[-4:], reasons)]
    assert_rows_equal(
        balances.get_rejected_lines(holding_lines(spark, LINES * 2)), rejected * 2
    )


def test_movement_tags(holdings):
    assert collect_tags(tag_movements(holdings)) == (
        "buy increase reduce keep sell buy buy sell buy buy sell buy keep buy"
    )
    assert collect_tags(get_first_snapshots(holdings)) == "buy sell"
    assert (
        collect_tags(get_first_snapshots(holdings, date(2023, 12, 31)))
        == "buy sell sell sell buy buy"
    )


def test_tags_ignore_floating_point_error_and_never_repeat_buy(spark):
    units = [
        ["0.3"],
        ["0.1", "0.2"],
        ["0.1", "0.2", "-0.3"],
        ["2"],
        ["-1"],
        ["-1.000001"],
    ]
    lines = [
        (f"2024010{n}", "1", "A", lot)
        for n, lots in enumerate(units, 1)
        for lot in lots
    ]
    assert (
        collect_tags(tag_movements(make_holdings(spark, lines)))
        == "buy keep sell increase reduce sell"
    )


def test_client_counts(positions):
    per_client = clients.funds_per_client(positions)
    assert_rows_equal(per_client, [(1, 1), (2, 1), (3, 2), (4, 2), (5, 2)])
    assert_rows_equal(
        clients.clients_with_most_funds(per_client), [(3, 2), (4, 2), (5, 2)]
    )
    assert_rows_equal(
        clients.clients_per_fund(positions), [("B", 4), ("BPI A", 3), ("bpi C", 1)]
    )


@pytest.mark.parametrize(
    "counts, expected",
    [([4, 4, 1, 1, 2, 9], [3.5, 3.0, 1.0, 9.0, 1.0]), ([], [None] * 5)],
)
def test_funds_per_client_kpis(spark, counts, expected):
    kpis = clients.funds_per_client_kpis(table(spark, "num_funds BIGINT", zip(counts)))
    assert_rows_equal(
        kpis, zip(["mean", "median", "mode", "max", "min"], expected), ordered=True
    )


def test_client_profiles(holdings):
    assert_rows_equal(
        clients.client_profiles(tag_movements(holdings)),
        [
            (1, 1, 3, 0, 1, True, 0),
            (2, 1, 1, 3, 3, False, 3),
            (3, 2, 3, 0, 0, True, 0),
            (4, 2, 3, 1, 1, False, 1),
            (5, 2, 2, 0, 0, True, 0),
        ],
    )


def test_fund_family_statistics(holdings, many_partitions):
    family_df = family.select_family(holdings)
    stddev = statistics.stdev([10, 15, 12, 12, 4, 0, 8, 6, 1])
    assert_rows_equal(
        family.describe_units(family_df),
        zip(
            "count mean std min 25% 50% 75% max".split(),
            [9, 68 / 9, stddev, 0, 4, 8, 12, 15],
        ),
        ordered=True,
    )
    assert [row.units for row in family.volume_by_date(family_df).collect()] == [
        10,
        23,
        22,
        13,
    ]
    assert_rows_equal(
        family.unit_extremes(family_df),
        [
            ("mode", 12.0, None),
            ("date_max_volume", 23.0, date(2023, 12, 31)),
            ("date_min_volume", 10.0, date(2023, 11, 30)),
        ],
    )


def test_fund_family_statistics_with_ties_and_single_row(spark):
    lines = [
        ("20240131", "1", "A", "0.3"),
        ("20240229", "1", "A", "0.2"),
        ("20240229", "2", "A", "0.1"),
    ]
    assert_rows_equal(
        family.unit_extremes(make_holdings(spark, lines)).drop("stat"),
        [(0.1, None), (0.3, date(2024, 1, 31)), (0.3, date(2024, 1, 31))],
    )
    stats = dict(family.describe_units(make_holdings(spark, lines[:1])).collect())
    assert (len(stats), stats["std"], stats["25%"]) == (8, None, 0.3)


def test_empty_fund_family_returns_no_rows(holdings):
    empty_df = family.select_family(holdings, "%")
    for summarise in (
        family.describe_units,
        family.volume_by_date,
        family.unit_extremes,
    ):
        assert summarise(empty_df).count() == 0


def test_distinct_combinations_with_same_label_are_not_merged(spark):
    client_funds = [("1", "A, B"), ("1", "C"), ("2", "A"), ("2", "B, C"), ("3", "A")]
    positions = balances.list_positions(
        make_holdings(spark, [("20240131", *pair, "0") for pair in client_funds])
    )
    combinations = portfolios.fund_combinations(positions)
    assert_rows_equal(combinations, [("A, B, C", 1, 2)] * 2)
    assert_rows_equal(portfolios.combination_count(combinations), [(2,)])


def test_churn_and_retention(holdings, positions):
    churn_df = retention.churn_by_month(tag_movements(holdings)).drop("churn_rate_pct")
    assert_rows_equal(churn_df, [(NOV, 2, 1), (DEC, 4, 0), (JAN, 3, 1), (FEB, 3, 1)])
    december_filter = "fund = 'B' AND month = '2023-12-01'"
    fund_churn_df = retention.churn_by_fund_month(positions).filter(december_filter)
    assert_rows_equal(fund_churn_df, [(DEC, "B", 3, 2, 200 / 3)])
    retention_df = retention.retention_by_fund_month(positions).filter(december_filter)
    assert_rows_equal(retention_df, [(DEC, "B", 3, 1, 100 / 3)])


def test_two_snapshots_in_last_month_count_as_both_churned_and_retained(spark):
    holdings = make_holdings(
        spark, [("20240101", "1", "A", "5"), ("20240131", "1", "A", "3")]
    )
    retention_df = retention.retention_by_fund_month(balances.list_positions(holdings))
    assert_rows_equal(retention_df, [(JAN, "A", 1, 1, 100.0)])
    assert_rows_equal(
        retention.build_fund_month_dashboard(holdings),
        [(JAN, "A", 1, 1, 0, 0, 1, 0, 5.0, 2.0, 100.0, 100.0)],
    )


def test_acquisition(positions):
    buys = retention.list_buys(positions)
    assert_rows_equal(
        retention.acquisition_by_month(buys), [(NOV, 1), (DEC, 3), (JAN, 1), (FEB, 1)]
    )
    top_funds = retention.top_acquisition_funds(buys)
    assert_rows_equal(top_funds, [("B", 3), ("BPI A", 3), ("bpi C", 1)], ordered=True)


def test_client_base_and_cohorts(holdings):
    assert_rows_equal(
        retention.client_base_by_month(holdings),
        [
            (NOV, 2, 2, 0, 0, 0),
            (DEC, 4, 3, 1, 0, 1),
            (JAN, 3, 0, 3, 0, 1),
            (FEB, 3, 0, 2, 1, 1),
        ],
    )
    assert_rows_equal(
        retention.cohort_retention(holdings.filter("client_id != 1")).drop(
            "retention_pct"
        ),
        [(NOV, 0, 1, 1), (NOV, 1, 1, 0), (NOV, 2, 1, 0), (NOV, 3, 1, 0)]
        + [(DEC, 0, 3, 3), (DEC, 1, 3, 2), (DEC, 2, 3, 2)],
    )


def test_open_positions_do_not_count_as_closed(positions):
    assert_rows_equal(
        retention.position_survival(positions),
        [("B", 1, 3, 2, 1 / 3), ("BPI A", 2, 1, 1, 0.0)],
    )


def test_fund_concentration(holdings):
    actual = clients.fund_concentration(holdings).filter("fund = 'B' AND holders > 1")
    assert_rows_equal(actual, [(date(2023, 12, 31), "B", 3, 14.0, 5, 0.5, 74 / 196)])


def test_fund_name_variants(spark, positions):
    names = ["bpi a ", "B", None, "\xe9", "e\u0301", "e"]
    assert_rows_equal(
        combined.fund_name_variants(table(spark, "fund STRING", zip(names)), positions),
        [("BPI A", "BPI A", 0, 3), ("bpi a ", "BPI A", 1, 0)]
        + [("\xe9", "e\u0301", 1, 0), ("e\u0301", "e\u0301", 1, 0)],
    )


def test_fund_flows(positions):
    assert_rows_equal(
        flows.fund_flows(positions),
        [
            (3, "B", "bpi C", DEC, JAN),
            (4, "B", "(OUT)", DEC, JAN),
            (5, "(IN)", "BPI A", DEC, FEB),
        ],
    )


def test_replacing_two_funds_with_one_is_not_a_switch(spark):
    lines = [
        ("20240131", "1", "A", "1"),
        ("20240115", "1", "B", "1"),
        ("20240229", "1", "C", "1"),
    ]
    positions = balances.list_positions(make_holdings(spark, lines))
    assert_rows_equal(
        flows.flow_matrix(flows.fund_flows(positions)),
        [("(IN)", "C", 1), ("A", "(OUT)", 1), ("B", "(OUT)", 1)],
        ordered=True,
    )
    assert flows.switch_routes(positions).count() == 0
