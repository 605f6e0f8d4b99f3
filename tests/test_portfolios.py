import random
from collections import Counter
from itertools import combinations

import pytest

from fundtide.operators.holdings import portfolios
from tests.building import table
from tests.comparing import assert_rows_equal


def random_portfolios(num_funds):
    rng = random.Random(8)
    fund_names = [f"fund {n}" for n in range(num_funds)]
    small_portfolios = [rng.sample(fund_names, rng.randrange(1, 7)) for _ in range(199)]
    return [sorted(portfolio) for portfolio in [fund_names, *small_portfolios]]


def make_positions(spark, client_funds):
    rows = [
        (client, fund) for client, funds in enumerate(client_funds) for fund in funds
    ]
    return table(spark, "client_id BIGINT, fund STRING", rows)


@pytest.mark.parametrize(
    "narrow, block_size", [(1_000, 1024), (64, 1024), (3, 7), (0, 30)]
)
def test_fund_pair_overlap_is_exact_for_every_counting_strategy(
    spark, narrow, block_size
):
    client_funds = random_portfolios(80)
    holder_counts = Counter(fund for funds in client_funds for fund in funds)
    pair_counts = Counter(
        pair for funds in client_funds for pair in combinations(funds, 2)
    )
    union_counts = {
        (a, b): holder_counts[a] + holder_counts[b] - n
        for (a, b), n in pair_counts.items()
    }
    assert_rows_equal(
        portfolios.fund_pair_overlap(
            make_positions(spark, client_funds), narrow, block_size
        ),
        [
            (b, a, n, holder_counts[b], holder_counts[a], n / union_counts[a, b])
            for (a, b), n in pair_counts.items()
        ],
    )


@pytest.mark.parametrize(
    "min_clients, min_share, needed", [(5, 0.001, 5), (2, 0.07, 14), (999, 0, 999)]
)
def test_frequent_fund_sets_match_brute_force_counts(
    spark, min_clients, min_share, needed
):
    client_funds = random_portfolios(9)
    counts = Counter(
        s
        for funds in client_funds
        for n in range(2, 10)
        for s in combinations(funds, n)
    )
    assert_rows_equal(
        portfolios.frequent_fund_sets(
            make_positions(spark, client_funds), min_clients, min_share
        ),
        [
            (list(funds), len(funds), n, n / 200)
            for funds, n in counts.items()
            if n >= needed
        ],
    )
