"""Input loaders and helpers shared by the queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.frames import repartition_if_small
from fundtide.operators.daily.correlation import ReturnSeries, pack_returns
from fundtide.operators.daily.evolution import filter_funds, get_requested_funds
from fundtide.operators.daily.history import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    LINEAGE_COLUMNS,
    build_history,
)
from fundtide.operators.daily.periods import Period, resolve_periods
from fundtide.operators.daily.returns import daily_returns
from fundtide.operators.holdings.balances import clean_lots, list_positions, sum_lots
from fundtide.operators.holdings.movements import tag_movements
from fundtide.sinks.report import Report
from fundtide.sources.tables import rename_daily_columns, read_table
from fundtide.storage import new_temp_path

# Default to a fixed as-of date so that results are reproducible for the same input tables.
DEFAULT_PERIOD = Period(end=date(2025, 12, 31))
# Session config key that overrides the default period, formatted as yyyy-MM-dd/yyyy-MM-dd.
PERIOD_CONF_KEY = "spark.fundtide.period"


def get_session_period(spark: SparkSession) -> Period:
    """Return the query period configured on the session, or the default if none is set."""
    conf_value = spark.conf.get(PERIOD_CONF_KEY, "")
    return Period.of(*conf_value.split("/")) if conf_value else DEFAULT_PERIOD


@contextmanager
def covering(spark: SparkSession, period: Period) -> Iterator[None]:
    """Temporarily set the session's period for queries built inside the `with` block."""
    previous_value = spark.conf.get(PERIOD_CONF_KEY, "")
    spark.conf.set(PERIOD_CONF_KEY, f"{period.start}/{period.end}")
    try:
        yield
    finally:
        spark.conf.set(PERIOD_CONF_KEY, previous_value)


def load_daily_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return rename_daily_columns(read_table(spark, data_dir, "daily_lines"))


def history(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURE_COLUMNS,
    period: Period | None = None,
    funds: DataFrame | None = None,
) -> DataFrame:
    """Load the daily history, reading and parsing only `measures`, optionally filtered to `funds`."""
    lines_df = load_daily_lines(spark, data_dir).selectExpr(
        *LINEAGE_COLUMNS, *KEY_COLUMNS, *measures
    )
    lines_df = (
        repartition_if_small(lines_df, *LINEAGE_COLUMNS)
        if funds is None
        else filter_funds(lines_df, funds)
    )
    return build_history(lines_df, period or get_session_period(spark))


def load_return_series(spark: SparkSession, data_dir: str) -> ReturnSeries:
    return pack_returns(daily_returns(history(spark, data_dir, ["net_assets"])))


def load_fund_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return get_requested_funds(read_table(spark, data_dir, "fund_requests"), kind)


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_periods(
        read_table(spark, data_dir, "report_periods"), get_session_period(spark)
    )


def load_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_lots(read_table(spark, data_dir, "holding_lines"))


def load_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sum_lots(load_lots(spark, data_dir))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_positions(load_lots(spark, data_dir))


def load_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_movements(load_holdings(spark, data_dir))


def create_report(spark: SparkSession, name: str) -> Report:
    return Report(spark, new_temp_path(spark, "reports"), name)
