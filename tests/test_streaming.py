import random

import pytest
from pyspark.errors import StreamingQueryException
from fundtide.operators.daily.history import KEY_COLUMNS, build_history
from fundtide.operators.holdings import balances, clients, movements
from fundtide.sources.tables import SCHEMAS
from fundtide.streaming.holdings import FundMonthHolders, PositionStatus
from fundtide.streaming.runner import read_table_stream
from tests.building import (
    day,
    holding_lines,
    random_holding_lines,
    table,
)
from tests.comparing import assert_rows_equal


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the landing directory and runs a new job instance.

    The helper can first run a job that fails mid-batch, to test recovery from the checkpoint.
    """

    def append_and_run(job_class, table_name, rows, crash_first=False):
        class CrashingJob(job_class):
            def merge(self, batch_df, batch_id):
                super().merge(batch_df, batch_id)
                raise InterruptedError("stopped before the stream recorded the batch")

        landing_dir = str(tmp_path / "landing")
        state_dir = tmp_path / "state"
        table(spark, SCHEMAS[table_name], rows).coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        if crash_first:
            with pytest.raises(StreamingQueryException, match="stopped before"):
                CrashingJob(spark, state_dir).start(
                    read_table_stream(spark, landing_dir, table_name)
                ).awaitTermination()
        job = job_class(spark, state_dir)
        job.start(read_table_stream(spark, landing_dir, table_name)).awaitTermination()
        return job.result(), spark.read.parquet(landing_dir)

    return append_and_run


def make_daily_line(source_file, source_row, fund, day_offset, value):
    return (
        source_file,
        source_row,
        None,
        "1",
        str(day(day_offset)),
        fund,
        *[str(value)] * 6,
    )


def test_position_status_handles_late_and_duplicate_rows(deliver):
    for seed in (13, 14, 13):
        rows = random_holding_lines(seed, 150)
        result_df, input_df = deliver(
            PositionStatus, "holding_lines", rows, crash_first=seed == 14
        )
        tagged_df = movements.tag_linked_snapshots(
            movements.with_adjacent_snapshots(balances.prepare_holdings(input_df))
        )
        assert_rows_equal(
            result_df, tagged_df.filter("next_date IS NULL").select(*result_df.columns)
        )


def test_single_row_batch_rewrites_only_one_positions_partition(spark, tmp_path):
    job = PositionStatus(spark, tmp_path, parts=8)
    job.merge(holding_lines(spark, random_holding_lines(13)), 0)
    initial_dirs = set(job.positions.folders())
    restarted_job = PositionStatus(spark, tmp_path)
    restarted_job.merge(holding_lines(spark, [("20240630", "999", "A", "1")]), 1)
    assert (
        len(initial_dirs) == 8
        and len(initial_dirs & set(restarted_job.positions.folders())) == 7
    )
    assert restarted_job.result().count() == job.result().count() + 1


def test_holders_are_deduplicated_across_batches(deliver):
    rows = sorted(random_holding_lines(15))
    for batch_index, batch_rows in enumerate([rows[:250], rows[200:], rows[:20]]):
        result_df, input_df = deliver(
            FundMonthHolders, "holding_lines", batch_rows, crash_first=batch_index == 1
        )
        positions_df = balances.list_positions(balances.clean_lots(input_df))
        assert_rows_equal(result_df, clients.clients_per_fund_month(positions_df))
