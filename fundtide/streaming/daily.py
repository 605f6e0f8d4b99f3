"""Streaming jobs for daily lines and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtide.operators.daily.history import KEY_COLUMNS
from fundtide.operators.daily.moments import monthly_moments, pooled_statistics
from fundtide.operators.daily.outliers import outliers_by_day
from fundtide.operators.daily.periods import Period
from fundtide.plans.incremental import TRADE_MONTH, merge_history, open_history
from fundtide.plans.ingest import workbook_lines
from fundtide.sinks.merged import MergedTable
from fundtide.sources.tables import rename_daily_columns
from fundtide.sources.workbooks import STANDARD_LAYOUT, SheetLayout
from fundtide.storage import scratch
from fundtide.streaming.runner import StreamJob


class _HistoryJob(StreamJob):
    """Base fund history job. Without a `period`, each batch is read up to its processing date."""

    def __init__(self, spark: SparkSession, path: str, period: Period | None = None):
        super().__init__(spark, path)
        self.period = period
        self.history = open_history(spark, f"{self.path}/history")


class WorkbookIngest(_HistoryJob):
    """Merge incoming workbooks into the fund history. Invalid files are logged and skipped."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: Period | None = None,
        layout: SheetLayout = STANDARD_LAYOUT,
    ):
        super().__init__(spark, path, period)
        self.layout = layout

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            lines_df = workbook_lines(batch_df, self.layout, materialize)
            merge_history(self.history, batch_id, lines_df, self.period)

    def result(self) -> DataFrame:
        return self.history.read()


class FundStatistics(_HistoryJob):
    """Incrementally update `fund_statistics` as `daily_lines` and their corrections arrive."""

    def __init__(self, spark: SparkSession, path: str, period: Period | None = None):
        super().__init__(spark, path, period)
        empty_moments_df = monthly_moments(self.history.read([]))
        self.moments = MergedTable(
            spark, f"{self.path}/moments", empty_moments_df.schema
        )
        self.statistics = MergedTable(
            spark, f"{self.path}/statistics", pooled_statistics(empty_moments_df).schema
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        months = merge_history(
            self.history, batch_id, rename_daily_columns(batch_df), self.period
        )
        self.moments.replace(
            batch_id, months, monthly_moments(self.history.read(months)), "month"
        )
        self.statistics.replace(
            batch_id, ["all"], pooled_statistics(self.moments.read()), "'all'"
        )

    def result(self) -> DataFrame:
        return self.statistics.read()


class OutlierAlerts(_HistoryJob):
    """Incrementally update each day's outliers as `daily_lines` arrive.

    Alerts are recomputed for every affected month, so they can be added, updated or retracted.
    """

    def __init__(self, spark: SparkSession, path: str, period: Period | None = None):
        super().__init__(spark, path, period)
        self.alerts = MergedTable(
            spark,
            f"{self.path}/alerts",
            "fund_code STRING, trade_date DATE, fund STRING, pct DOUBLE, "
            "lower_bound DOUBLE, upper_bound DOUBLE",
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        months = merge_history(
            self.history, batch_id, rename_daily_columns(batch_df), self.period
        )
        alerts_df = outliers_by_day(
            self.history.read(months).select(*KEY_COLUMNS, "pct")
        )
        self.alerts.replace(batch_id, months, alerts_df, TRADE_MONTH)

    def result(self) -> DataFrame:
        return self.alerts.read()
