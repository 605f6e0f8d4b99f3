import statistics

import numpy as np
import pytest
from fundtide.queries import funds, inputs
from fundtide.storage import checkpoint
from tests.building import day, history, table
from tests.comparing import assert_rows_equal


def reference_correlation(left, right):
    common_days = sorted(left.keys() & right.keys())
    x, y = [left[n] for n in common_days], [right[n] for n in common_days]
    if len(set(x)) < 2 or len(set(y)) < 2:
        return len(common_days), None
    x, y = ([v / max(map(abs, values)) for v in values] for values in (x, y))
    return len(common_days), statistics.correlation(x, y)


@pytest.fixture(scope="module")
def awkward_returns():
    rng = np.random.default_rng(4)
    by_fund = {
        f"fund {n}": {d: rng.normal() for d in range(40) if rng.random() < 0.7}
        for n in range(14)
    }
    return by_fund | {
        "Twin": by_fund["fund 1"],
        "twin": by_fund["fund 1"],
        "constant": dict.fromkeys(range(40), 0.1),
        "constant while shared": dict.fromkeys(range(5), 0.3)
        | {d: d / 7 for d in range(50, 90)},
        "off centre": {
            d: rng.normal() + 1e9 * (d > 20) for d in [*range(9), *range(50, 90)]
        },
        "huge": {0: 1e200, 1: 0.5, 2: -0.25, 3: 0.125, 4: 0.3},
        "one day": {3: 1.0},
        "\U0001f600 apart": {200: 1.0, 201: 2.0},
        "Ａ apart": {200: 2.0, 201: 1.0},
    }


def test_wide_format_matches_long_format(spark, data_dir):
    fund_names = sorted(
        row.fund for row in inputs.load_return_series(spark, data_dir).table.collect()
    )

    def unpivot(wide_df):
        return [
            (row[0], *cell)
            for row in wide_df.collect()
            for cell in zip(fund_names, row[1:])
        ]

    matrix = unpivot(funds.correlation_matrix_wide(spark, data_dir))
    assert_rows_equal(matrix, funds.correlation_matrix(spark, data_dir))
    by_date = unpivot(funds.returns_pivot_wide(spark, data_dir))
    assert_rows_equal(
        [c for c in by_date if c[2] is not None], funds.returns_pivot(spark, data_dir)
    )
