import numpy as np
import pytest
from fundtide.queries import funds
from tests.building import day, history, table


def simulate_arima(ar, ma, length, seed=7):
    shocks = np.random.default_rng(seed).normal(size=length)
    diffs = np.zeros(length)
    for t in range(1, length):
        diffs[t] = ar * diffs[t - 1] + shocks[t] + ma * shocks[t - 1]
    return 1_000 + diffs.cumsum()


def grid_search_min_rmse(levels):
    """Return the minimum one-step-ahead RMSE over a grid of AR and MA coefficients."""
    ar, ma = np.meshgrid(*[np.linspace(-0.99, 0.99, 67)] * 2)
    diffs, residual, sse = np.diff(levels), 0.0, 0.0
    for previous, current in zip(diffs, diffs[1:]):
        residual = current - ar * previous - ma * residual
        sse += residual**2
    return np.sqrt(sse.min() / (len(diffs) - 1))


def test_forecast_fit_matches_grid_search_rmse(spark, large_data_dir):
    filled = funds.business_day_fill(spark, large_data_dir).dropna().toPandas()
    series = filled.sort_values("trade_date").groupby("fund").net_assets
    forecasts = (
        funds.fund_forecast(spark, large_data_dir).toPandas().sort_values("trade_date")
    )
    assert forecasts.fund.nunique() > 50
    for fund, rows in forecasts.groupby("fund"):
        margins = (rows.high - rows.forecast).to_numpy()
        levels = series.get_group(fund).to_numpy()
        assert len(rows) == 10 and (np.diff(margins) >= 0).all()
        if len(levels) >= 100:
            assert margins[0] == pytest.approx(
                1.96 * grid_search_min_rmse(levels), rel=0.02
            )


def test_backtest_accuracy_and_interval_coverage(spark, large_data_dir):
    metrics_df = funds.forecast_backtest(spark, large_data_dir).selectExpr(
        "fund",
        "abs(actual - forecast) AS error",
        "abs(actual - naive) AS naive_error",
        "int(actual BETWEEN low AND high) AS covered",
    )
    by_fund = metrics_df.toPandas().groupby("fund").mean().query("naive_error > 0")
    assert len(by_fund) >= 50
    assert (by_fund.error / by_fund.naive_error).median() <= 1.1
    assert by_fund.covered.mean() >= 0.75
