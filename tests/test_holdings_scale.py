"""Check that holdings jobs scale partition counts with input size, keeping rows per task bounded."""

import re
from datetime import date

import pytest

from fundtide import frames
from fundtide.operators.holdings import flows
from fundtide.operators.holdings.balances import list_positions, prepare_holdings
from fundtide.operators.holdings.revisions import compute_revisions
from fundtide.plans import lifecycle_report
from fundtide.plans.incremental import merge_movements, open_movements
from fundtide.queries import holdings
from fundtide.sinks.merged import MergedTable
from fundtide.streaming.holdings import FundMonthHolders
from tests.building import holding_lines, random_holding_lines, table
from tests.comparing import assert_rows_equal
from tests.test_scale import capture_explain


@pytest.fixture
def tasks(spark):
    """Return a task count higher than the core count or session settings would produce."""
    return spark.sparkContext.defaultParallelism + 9


@pytest.fixture
def lines(spark, monkeypatch, tasks):
    """Return enough holding lines to fill `tasks` partitions."""
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    raw_df = holding_lines(spark, random_holding_lines(12, 10 * tasks))
    return frames.with_sql_columns(
        raw_df, delivered_at="TIMESTAMP '2024-06-03 06:00:00Z'"
    )


def get_shuffle_partition_counts(df) -> list[int]:
    """Return each shuffle's partition count in execution order. No aggregation may precede them."""
    plan = capture_explain(df, "simple")
    subplan = plan[plan.index("Exchange hashpartitioning(client_id") :]
    assert "Aggregate" not in subplan.rpartition("Exchange")[2]
    return [
        int(n) for n in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", subplan)
    ][::-1]


def test_all_revision_shuffles_scale_with_row_count(lines, tasks):
    assert get_shuffle_partition_counts(compute_revisions(lines)) == [tasks] * 3


def test_holdings_are_partitioned_by_position_and_sorted_by_date(lines, tasks):
    prepared = prepare_holdings(lines)
    assert get_shuffle_partition_counts(prepared) == [tasks]
    rows = prepared.selectExpr(
        "spark_partition_id()", "client_id", "fund", "snapshot_date"
    )
    rows = [tuple(row) for row in rows.collect()]
    assert rows == sorted(rows)
    assert len({row[:3] for row in rows}) == len({row[1:3] for row in rows})


def test_first_snapshot_partitions_scale_with_row_count(spark, tmp_path, lines, tasks):
    lines.write.parquet(f"{tmp_path}/holding_lines.parquet")
    assert get_shuffle_partition_counts(
        holdings.first_snapshot_rule(spark, str(tmp_path))
    ) == [tasks]


@pytest.fixture
def merged(monkeypatch):
    """Capture the DataFrame passed to each `MergedTable.replace` call."""
    captured_dfs = []
    original_replace = MergedTable.replace

    def spy_replace(self, batch, parts, rows, part_of):
        captured_dfs.append(rows)
        original_replace(self, batch, parts, rows, part_of)

    monkeypatch.setattr(MergedTable, "replace", spy_replace)
    return captured_dfs


def test_holder_merge_partitions_scale_with_total_row_count(
    spark, tmp_path, lines, tasks, merged
):
    for batch_id in (0, 1):
        FundMonthHolders(spark, tmp_path).merge(lines, batch_id)
    assert (
        get_shuffle_partition_counts(merged[0])
        == [tasks]
        < get_shuffle_partition_counts(merged[2])
    )


def test_movement_merge_partitions_scale_with_total_row_count(
    spark, tmp_path, lines, tasks, merged
):
    for batch_id in (0, 1):
        merge_movements(open_movements(spark, tmp_path), batch_id, lines)
    assert (
        get_shuffle_partition_counts(merged[0])
        == [tasks]
        < get_shuffle_partition_counts(merged[1])
    )


def test_report_scan_and_tagging_partitions_scale_with_row_count(
    spark, report, tasks, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 40)
    partition_counts = []

    def spy_on(operator):
        return lambda df: partition_counts.append(
            df.rdd.getNumPartitions()
        ) or operator(df)

    retention = lifecycle_report.retention
    monkeypatch.setattr(lifecycle_report, "list_positions", spy_on(list_positions))
    monkeypatch.setattr(retention, "churn_by_month", spy_on(retention.churn_by_month))
    lines = holding_lines(
        spark, [("20240131", str(n), "A", "1") for n in range(40 * tasks)]
    )
    _, tables = lifecycle_report.write_lifecycle_report(
        lambda: lines, report, with_csv=False
    )
    assert partition_counts == [tasks, tasks]
    assert len(tables["tag_movements"].inputFiles()) == tasks
    assert len(tables) == 21


@pytest.mark.parametrize("before", [None, "3"])
def test_bounded_scans_restores_session_config_on_error(spark, before):
    session = spark.newSession()
    conf_key = "spark.sql.files.minPartitionNum"
    if before:
        session.conf.set(conf_key, before)
    with pytest.raises(KeyError), frames.bounded_scans(session.range(0)):
        raise KeyError
    assert session.conf.get(conf_key, None) == before


@pytest.fixture
def odd_positions(spark):
    """Return positions built from duplicates, overlapping months and null clients, funds and dates."""
    rows = [
        (1, "A", 1),
        (1, "A", 1),
        (1, "A", 2),
        (1, "B", 4),
        (1, "C", 1),
        (1, "C", 2),
    ]
    rows += [
        (1, "C", 4),
        (1, "D", None),
        (2, "A", None),
        (None, "A", 1),
        (None, "B", 2),
    ]
    rows += [(3, None, 1), (3, "A", 2)]
    dated_rows = [
        (client, fund, month and date(2024, month, 9)) for client, fund, month in rows
    ]
    return list_positions(
        table(spark, "client_id BIGINT, fund STRING, snapshot_date DATE", dated_rows)
    )


def test_fund_flows_handle_duplicates_overlaps_and_nulls(odd_positions):
    january, february, april = (date(2024, month, 1) for month in (1, 2, 4))
    expected = [(1, "A", "B", february, april), (3, None, "A", january, february)]
    assert_rows_equal(flows.fund_flows(odd_positions), expected)
    assert_rows_equal(flows.fund_flows(odd_positions.limit(0)), [])


def test_fund_flows_collect_client_months_without_exploding_positions(
    odd_positions, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(flows, "checkpoint", lambda df: captured_dfs.append(df) or df)
    flows.fund_flows(odd_positions)
    assert "Generate" not in capture_explain(captured_dfs[0], "simple")
