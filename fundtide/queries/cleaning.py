"""Queries that read, clean and audit the daily sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundtide.operators.daily import audits, headers, history, periods
from fundtide.operators.daily.history import (
    HISTORY_COLUMNS,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    LINEAGE_COLUMNS,
)
from fundtide.plans import incremental, ingest
from fundtide.queries import inputs
from fundtide.queries.inputs import get_session_period
from fundtide.sources.tables import read_table
from fundtide.storage import new_temp_path


def _load_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_trade_dates(inputs.load_daily_lines(spark, data_dir))


def xlsx_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every workbook data cell as a typed value with its file, row, column and header."""
    return ingest.workbook_cells(read_table(spark, data_dir, "daily_workbooks"))


def ingest_daily_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbooks into the fund history and return its nine standard columns."""
    files = read_table(spark, data_dir, "daily_workbooks")
    history_df = ingest.store_history(
        files, inputs.create_report(spark, "history"), get_session_period(spark)
    )
    return history_df.select(*HISTORY_COLUMNS)


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the daily job uses each drop folder file, and how many of its rows it uses."""
    files = read_table(spark, data_dir, "daily_workbooks")
    return ingest.audit_workbooks(
        files, inputs.create_report(spark, "audit"), get_session_period(spark)
    )


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet's headers to their canonical field names."""
    return headers.list_headers(
        headers.grid_headers(read_table(spark, data_dir, "daily_grid"))
    )


def union_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all sheets as strings, aligning columns by header."""
    return headers.grid_lines(read_table(spark, data_dir, "daily_grid"))


def clean_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the six measure columns of each line as numbers."""
    return history.clean_measures(
        inputs.load_daily_lines(spark, data_dir).select(
            *LINEAGE_COLUMNS, *MEASURE_COLUMNS
        )
    )


def clean_trade_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's trade date, dropping lines without a valid one."""
    return _load_dated_lines(spark, data_dir).select(*LINEAGE_COLUMNS, "trade_date")


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines dated within the period, including restated ones."""
    dated_lines = _load_dated_lines(spark, data_dir).select(
        *LINEAGE_COLUMNS, *KEY_COLUMNS
    )
    return history.filter_period(dated_lines, get_session_period(spark))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file and row of the latest record per fund code, date and fund name."""
    return history.deduplicate_keep_last(
        _load_dated_lines(spark, data_dir).select(*KEY_COLUMNS, *LINEAGE_COLUMNS)
    )


def consolidate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned daily fund history, sorted by fund code and date."""
    return history.sort_history(inputs.history(spark, data_dir))


def daily_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history table by upserting the lines in three batches, in order of arrival."""
    lines = inputs.load_daily_lines(spark, data_dir)
    path = new_temp_path(spark, "history")
    return incremental.update_history(lines, path, get_session_period(spark), batches=3)


def report_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual date range and the report name for each requested period."""
    return periods.describe_periods(
        _load_dated_lines(spark, data_dir), inputs.load_periods(spark, data_dir)
    )


def daily_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the values that cleaning would drop or set to null."""
    raw_lines = read_table(spark, data_dir, "daily_lines")
    return ingest.quarantine_daily_values(
        raw_lines, inputs.create_report(spark, "quarantine")
    )


def restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund days delivered more than once, flagging those whose measures changed."""
    lines = inputs.load_daily_lines(spark, data_dir)
    return audits.audit_restatements(
        history.clean_lines(lines, get_session_period(spark))
    )


def missing_fund_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of business days on which a fund has no data but other funds do."""
    return audits.audit_gaps(filter_period(spark, data_dir))
