"""Tests for the explanatory queries: the asset bridge, outlier attribution and revisions."""

import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from fundtide import frames, joins
from fundtide.operators import combined
from fundtide.operators.combined import attribute_outliers
from fundtide.operators.daily.bridge import asset_bridge
from fundtide.operators.holdings.balances import clean_lots
from fundtide.queries import holdings, holdings_sql
from fundtide.sources.tables import SCHEMAS
from tests.building import history, holding_lines, random_holding_lines, table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.test_scale import capture_explain

LOTS_SCHEMA = "client_id BIGINT, fund STRING, snapshot_date DATE, units DOUBLE"
OUTLIERS_SCHEMA = (
    "fund STRING, trade_date DATE, pct DOUBLE, upper_bound DOUBLE, fund_code STRING"
)


def test_asset_bridge_assigns_trades_to_month_of_next_observation(spark):
    jan_5 = date(2024, 1, 5)
    jan_20 = date(2024, 1, 20)
    mar_2 = date(2024, 3, 2)
    rows = [
        (jan_5, 100, 50, 0),
        (jan_20, 110, 4, 1),
        (date(2024, 1, 30), None, 7, None),
    ]
    rows += [(mar_2, 0, None, 120), (date(2024, 4, 1), None, 9, 9)]
    keyed_rows = [(None, day, "A", *measures) for day, *measures in rows]
    assert_rows_equal(
        asset_bridge(history(spark, keyed_rows, ["net_assets", "buys", "sells"])),
        [
            ("A", None, date(2024, 1, 1), jan_5, 100.0, 4.0, 1.0, 7.0, jan_20, 110.0),
            ("A", None, date(2024, 3, 1), jan_20, 110.0, 7.0, 120.0, 3.0, mar_2, 0.0),
        ],
    )


def test_outlier_attribution_requires_balances_in_both_months(spark):
    lines = [
        ("20240131", "1", "A", "5"),
        ("20240131", "2", "A", "9"),
        ("20240215", "1", "A", "99"),
    ]
    lines += [("20240229", "1", "A", "8"), ("20240229", "3", "A", "3")]
    days = [(date(2024, 2, 1), 9.0), (date(2024, 2, 2), -9.0), (date(2024, 3, 1), 9.0)]
    schema = (
        "trade_date DATE, pct DOUBLE, fund STRING, upper_bound DOUBLE, fund_code STRING"
    )
    outliers = table(spark, schema, [(*day, "A", 1.0) for day in days])
    actual = attribute_outliers(outliers, clean_lots(holding_lines(spark, lines)))
    expected = [("up", 2, 6.0, 1, 3.0), ("down", 1, -9.0, 2, -9.0), ("up", *[None] * 4)]
    assert_rows_equal(actual.select(*actual.columns[4:]), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_outlier_attribution_handles_gaps_duplicates_and_nulls(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    jan, feb, mar, apr = (date(2024, month, 20) for month in (1, 2, 3, 4))
    rows = [
        (1, "A", jan, 5.0),
        (1, "A", mar, 2.0),
        (1, "A", mar, 2.0),
        (2, "A", jan, 1.0),
    ]
    rows += [
        (2, "A", date(2024, 2, 1), 70.0),
        (2, "A", feb, None),
        (None, "A", feb, 3.0),
    ]
    rows += [
        (1, "", jan, 6.0),
        (1, "", feb, 6.0),
        (1, None, jan, 1.0),
        (1, None, feb, 2.0),
    ]
    lots = table(spark, LOTS_SCHEMA, [*rows, (3, "A", None, 8.0)])
    expected = [
        ("A", feb, -9.0, 2, -6.0, 1, -5.0),
        ("A", feb, 9.0, 1, 3.0, None, 3.0),
        *[("A", mar, 9.0, 1, 4.0, 1, 4.0)] * 2,
        ("", feb, 9.0, 0, 0.0, None, None),
        *[
            (fund, day, -9.0, *[None] * 4)
            for fund, day in (("A", apr), ("B", feb), (None, feb))
        ],
    ]
    outliers = table(spark, OUTLIERS_SCHEMA, [(*row[:3], 1.0) for row in expected])
    actual = attribute_outliers(outliers, lots)
    assert_rows_equal(
        actual.select("fund", "trade_date", "pct", *actual.columns[5:]), expected
    )
    assert_rows_equal(
        attribute_outliers(outliers, lots.limit(0)).select("movers"), [(None,)] * 8
    )
    assert_rows_equal(attribute_outliers(outliers.limit(0), lots), [])


def test_lots_are_shuffled_once_with_partitions_sized_by_row_count(spark, monkeypatch):
    captured_dfs = []
    num_partitions = spark.sparkContext.defaultParallelism + 9
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 2)
    monkeypatch.setattr(
        combined, "lookup", lambda df: captured_dfs.append(df) or joins.lookup(df)
    )
    outliers = table(spark, OUTLIERS_SCHEMA, [("A", date(2024, 2, 1), 9.0, 1.0)])
    attribute_outliers(
        outliers,
        table(spark, LOTS_SCHEMA, [(1, "A", date(2024, 1, 31), 5.0)] * num_partitions),
    )
    plan = capture_explain(captured_dfs[-1], "simple").splitlines()
    shuffles = [line for line in plan if "Exchange" in line and "client_id" in line]
    assert len(shuffles) == 1 and f", {num_partitions})" in shuffles[0]


def test_revisions_match_sql_for_out_of_order_deliveries(spark, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    rng = random.Random(1)
    minute = timedelta(minutes=1)
    month_ends = [
        datetime(2024, n, 1, tzinfo=timezone.utc) - minute for n in (1, 2, 5, 6, 9)
    ]
    lines = [(*line, rng.choice(month_ends)) for line in random_holding_lines(21, 900)]
    lines.append(("bad", "1", "A", "1", month_ends[1] + minute))
    arrow_table = table(spark, SCHEMAS["holding_lines"], lines).toArrow()
    for name in SCHEMAS:
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet")
    actual = holdings.lifecycle_revisions(spark, tmp_path)
    assert actual.select("status").distinct().count() == 3
    assert_matches_sql(actual, tmp_path, holdings_sql.LIFECYCLE_REVISIONS)
