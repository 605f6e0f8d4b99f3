"""Incrementally updates the fund history and movements tables without reprocessing old input.

Regardless of how the input is split into batches, the stored tables match those of a single full
run. Merges are idempotent: a batch whose ID has already been merged is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.frames import aggregate, with_sql_columns, repartition_by_row_count
from fundtide.functions.calendar import format_month, month_start
from fundtide.operators.daily.history import (
    HISTORY_COLUMNS,
    MEASURE_COLUMNS,
    LINEAGE_COLUMNS,
    clean_lines,
    deduplicate_keep_last,
)
from fundtide.operators.daily.periods import Period
from fundtide.operators.holdings.balances import (
    POSITION_KEY,
    SNAPSHOT_KEY,
    clean_lots,
    get_snapshot_dates,
)
from fundtide.operators.holdings.movements import (
    DEFAULT_CUTOFF,
    with_adjacent_snapshots,
    tag_linked_snapshots,
)
from fundtide.sinks.merged import MergedTable, list_distinct_partitions

TRADE_MONTH = format_month("trade_date")

# Movements are partitioned by the month of the position's *next* snapshot, with each position's
# latest row in a dedicated partition. New lines from a given month onward only affect rows whose
# next snapshot is in that month or later, or that have none, so earlier partitions are never read.
_LATEST_PARTITION = "newest"
_NEXT_SNAPSHOT_MONTH = f"coalesce({format_month('next_date')}, '{_LATEST_PARTITION}')"


def open_history(spark: SparkSession, path: str) -> MergedTable:
    """Open the fund history: the latest record per key with lineage, partitioned by trade month."""
    measures_ddl = ", ".join(f"{name} DOUBLE" for name in MEASURE_COLUMNS)
    key_ddl = "fund_code STRING, trade_date DATE, fund STRING"
    return MergedTable(
        spark, path, f"{key_ddl}, {measures_ddl}, source_file STRING, source_row BIGINT"
    )


def merge_history(
    history: MergedTable, batch_id: int, lines: DataFrame, period: Period | None = None
) -> list[str]:
    """Upsert a batch of lines into the history and return the affected months.

    A stored row is only overwritten by one from a later source file or row, so late-arriving stale
    records have no effect.
    """
    updates = clean_lines(lines, period).select(*HISTORY_COLUMNS, *LINEAGE_COLUMNS)
    months = list_distinct_partitions(updates, TRADE_MONTH)
    history.replace(
        batch_id,
        months,
        deduplicate_keep_last(history.read(months).union(updates)),
        TRADE_MONTH,
    )
    return months


def open_movements(spark: SparkSession, path: str) -> MergedTable:
    """Open the movements table, including the `previous_units` and `next_date` used for tagging."""
    return MergedTable(
        spark,
        path,
        "client_id BIGINT, fund STRING, snapshot_date DATE, units DOUBLE, month DATE, "
        "previous_units DOUBLE, next_date DATE, tag STRING",
    )


def list_snapshot_months(lines: DataFrame) -> list[str]:
    """Return the distinct snapshot months of the holdings lines, in ascending order."""
    return list_distinct_partitions(
        get_snapshot_dates(lines), format_month("snapshot_date")
    )


def merge_movements(
    movements: MergedTable,
    batch_id: int,
    lines: DataFrame,
    cutoff: date = DEFAULT_CUTOFF,
) -> None:
    """Insert new snapshots, add late-arriving lines to existing ones, and retag affected rows."""
    months = list_snapshot_months(lines)
    affected_partitions = [
        partition for partition in movements.parts if months and partition >= months[0]
    ]
    existing = movements.read(affected_partitions).select(
        *SNAPSHOT_KEY, "units", "previous_units"
    )
    lots = existing.unionByName(clean_lots(lines), allowMissingColumns=True)
    balances = aggregate(
        repartition_by_row_count(lots, existing.count() + lines.count(), *POSITION_KEY),
        SNAPSHOT_KEY,
        units="sum(units)",
        month=month_start("snapshot_date"),
        stored_previous="max(previous_units)",
    )
    # A position's first reloaded row may follow a row in a partition that was not read, so fall
    # back to its stored `previous_units`.
    linked_snapshots = with_sql_columns(
        with_adjacent_snapshots(balances),
        previous_units="coalesce(previous_units, stored_previous)",
    ).drop("stored_previous")
    movements.replace(
        batch_id,
        affected_partitions,
        tag_linked_snapshots(linked_snapshots, cutoff),
        _NEXT_SNAPSHOT_MONTH,
    )


def split_batches_by_arrival(
    lines: DataFrame,
    arrival_col: str,
    num_batches: int = 1,
    last_batch_id: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Split the lines that arrived after `last_batch_id` into `num_batches` equal time intervals.

    A batch's ID is the end of its interval in epoch microseconds, so an interrupted run resumes
    from the first unmerged lines. New lines must not be added with a backdated arrival time.
    """
    if last_batch_id is not None:
        lines = lines.filter(f"{arrival_col} > timestamp_micros({last_batch_id})")
    arrival_micros = f"unix_micros({arrival_col})"
    min_micros, max_micros = lines.selectExpr(
        f"min({arrival_micros})", f"max({arrival_micros})"
    ).first()
    if min_micros is None:
        return
    batch_ends = sorted(
        {
            min_micros + (max_micros - min_micros) * i // num_batches
            for i in range(1, num_batches + 1)
        }
    )
    for previous_end, end in zip([min_micros - 1, *batch_ends], batch_ends):
        bounds_sql = f"timestamp_micros({previous_end + 1}) AND timestamp_micros({end})"
        yield end, lines.filter(f"{arrival_col} BETWEEN {bounds_sql}")


def update_history(
    lines: DataFrame, path: str, period: Period | None = None, batches: int = 1
) -> DataFrame:
    """Merge the lines with a new `received_at` into the history at `path`, and return it."""
    history = open_history(lines.sparkSession, path)
    for batch_id, batch_df in split_batches_by_arrival(
        lines, "received_at", batches, history.last_batch
    ):
        merge_history(history, batch_id, batch_df, period)
    return history.read()


def update_movements(
    lines: DataFrame, path: str, cutoff: date = DEFAULT_CUTOFF, batches: int = 1
) -> DataFrame:
    """Merge the lines with a new `delivered_at` into the movements at `path`, and return them."""
    movements = open_movements(lines.sparkSession, path)
    for batch_id, batch_df in split_batches_by_arrival(
        lines, "delivered_at", batches, movements.last_batch
    ):
        merge_movements(movements, batch_id, batch_df, cutoff)
    return movements.read().drop("previous_units", "next_date")
