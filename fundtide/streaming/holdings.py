"""Streaming jobs for holdings lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundtide.frames import aggregate, with_sql_columns, repartition_by_row_count
from fundtide.functions.calendar import format_month, month_start
from fundtide.operators.holdings.balances import (
    POSITION_KEY,
    SNAPSHOT_KEY,
    clean_lots,
    sum_lots,
)
from fundtide.operators.holdings.movements import (
    POSITION_WINDOW,
    DEFAULT_CUTOFF,
    with_adjacent_snapshots,
    tag_linked_snapshots,
)
from fundtide.plans.incremental import list_snapshot_months
from fundtide.sinks.merged import MergedTable, list_distinct_partitions
from fundtide.streaming.runner import StreamJob

_MONTH = format_month("month")


class PositionStatus(StreamJob):
    """Maintain the latest balance and tag of each position as `holding_lines` arrive.

    Only the two latest snapshots per position are stored. Snapshot dates are never deleted, so an
    older one cannot re-enter the latest two, and late lines for it have no effect. Positions are
    hashed into `parts` partitions, and each batch reads and rewrites only those it affects. An
    existing table keeps the partition count it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cutoff: date = DEFAULT_CUTOFF,
        parts: int = 32,
    ):
        super().__init__(spark, path)
        self.cutoff = cutoff
        self.positions = MergedTable(
            spark,
            f"{self.path}/positions",
            "client_id BIGINT, fund STRING, snapshot_date DATE, units DOUBLE, "
            "previous_units DOUBLE, previous_date DATE, tag STRING",
        )
        parts = next((name.rpartition("-")[2] for name in self.positions.parts), parts)
        self._part = f"concat(pmod(xxhash64(client_id, fund), {parts}), '-of-{parts}')"

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        lots_df = clean_lots(batch_df)
        affected_partitions = list_distinct_partitions(lots_df, self._part)
        existing_df = self.positions.read(affected_partitions)
        snapshots_df = existing_df.selectExpr(
            *POSITION_KEY,
            "stack(2, snapshot_date, units, previous_date, previous_units) "
            "AS (snapshot_date, units)",
        )
        holdings_df = sum_lots(snapshots_df.dropna().unionByName(lots_df))
        linked_df = with_sql_columns(
            with_adjacent_snapshots(holdings_df),
            previous_date=f"lag(snapshot_date) {POSITION_WINDOW}",
        )
        latest_df = tag_linked_snapshots(
            linked_df.filter("next_date IS NULL"), self.cutoff
        )
        rebalanced_df = with_sql_columns(latest_df, part=self._part).hint(
            "rebalance", "part"
        )
        self.positions.replace(
            batch_id,
            affected_partitions,
            rebalanced_df.select(*existing_df.columns),
            self._part,
        )

    def result(self) -> DataFrame:
        return self.positions.read().select(
            *SNAPSHOT_KEY, "units", "previous_units", "tag"
        )


class FundMonthHolders(StreamJob):
    """Maintain the exact distinct holder count per fund and month as `holding_lines` arrive."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.holders = MergedTable(
            spark, f"{self.path}/holders", "month DATE, client_id BIGINT, fund STRING"
        )
        self.counts = MergedTable(
            spark,
            f"{self.path}/counts",
            "month DATE, fund STRING, unique_clients BIGINT",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = clean_lots(batch_df).selectExpr(
            f"{month_start('snapshot_date')} AS month", *POSITION_KEY
        )
        months = list_snapshot_months(batch_df)
        existing_df = self.holders.read(months)
        row_count = existing_df.count() + batch_df.count()
        holders_df = repartition_by_row_count(
            existing_df.union(incoming_df), row_count, *POSITION_KEY
        ).distinct()
        self.holders.replace(batch_id, months, holders_df, _MONTH)
        counts_df = aggregate(
            self.holders.read(months), ["month", "fund"], unique_clients="count(*)"
        )
        self.counts.replace(batch_id, months, counts_df, _MONTH)

    def result(self) -> DataFrame:
        return self.counts.read()
