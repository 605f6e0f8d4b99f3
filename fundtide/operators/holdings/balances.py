"""Parse raw lines and aggregate them to one balance per client, fund and snapshot date."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtide.frames import (
    aggregate,
    with_sql_columns,
    with_sql_columns_no_pushdown,
    repartition_by_row_count,
)
from fundtide.functions.calendar import month_start
from fundtide.functions.parsing import (
    parse_compact_date,
    parse_number,
    parse_integer,
    strip,
)
from fundtide.sources.holdings_csv import REQUIRED_COLUMNS

POSITION_KEY = ("client_id", "fund")
SNAPSHOT_KEY = (*POSITION_KEY, "snapshot_date")

_SNAPSHOT_DATE_EXPR = parse_compact_date("string(fecha_contenido)")

# Rejection reason for each field that can fail to parse. The first matching reason is reported.
_REJECTION_REASONS = {
    "snapshot_date": "bad_date",
    "fund": "bad_fund",
    "units": "bad_units",
    "client_id": "bad_client",
}


def _parse_lines(lines: DataFrame) -> DataFrame:
    return with_sql_columns_no_pushdown(
        lines,
        client_id=parse_integer("string(nuc)"),
        fund=f"nullif({strip('des_produto')}, '')",
        snapshot_date=_SNAPSHOT_DATE_EXPR,
        units=parse_number("string(nr_unidades)"),
    )


def clean_lots(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse lines into lots, dropping any with an invalid field. Supports streaming input."""
    required_fields = [*SNAPSHOT_KEY, "units"]
    return (
        _parse_lines(lines)
        .select(*required_fields, *passthrough_columns)
        .dropna(subset=required_fields)
    )


def partition_lots_by_position(lines: DataFrame) -> DataFrame:
    """Apply `clean_lots` and repartition by position, counting `lines` to bound partition size."""
    return repartition_by_row_count(clean_lots(lines), lines.count(), *POSITION_KEY)


def get_snapshot_dates(lines: DataFrame) -> DataFrame:
    """Return the distinct valid `snapshot_date` values, reading only the date column."""
    raw_dates = lines.select("fecha_contenido").distinct()
    return (
        with_sql_columns_no_pushdown(raw_dates, snapshot_date=_SNAPSHOT_DATE_EXPR)
        .select("snapshot_date")
        .dropna()
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that `clean_lots` drops, each with a rejection `reason`."""
    when_clauses = " ".join(
        f"WHEN {name} IS NULL THEN '{reason}'"
        for name, reason in _REJECTION_REASONS.items()
    )
    validated = _parse_lines(lines).selectExpr(
        *REQUIRED_COLUMNS, f"CASE {when_clauses} END AS reason"
    )
    return validated.filter("reason IS NOT NULL")


def sum_lots(lots: DataFrame) -> DataFrame:
    """Sum units per client, fund and snapshot date, and add a `month` column."""
    return with_sql_columns(
        aggregate(lots, SNAPSHOT_KEY, units="sum(units)"),
        month=month_start("snapshot_date"),
    )


def prepare_holdings(lines: DataFrame) -> DataFrame:
    """Build holdings from raw lines. Duplicate lines are summed, not deduplicated.

    Batch output is clustered by position and sorted by date, so it compresses well when stored and
    each position aggregates to one row before any later shuffle. Streaming output is unordered.
    """
    if lines.isStreaming:
        return sum_lots(clean_lots(lines))
    return sum_lots(partition_lots_by_position(lines)).sortWithinPartitions(
        *SNAPSHOT_KEY
    )


def list_positions(holdings: DataFrame) -> DataFrame:
    """Return `first_date`, `last_date`, and sorted `dates` and `months` per client and fund.

    This is sufficient for reports on which clients held which funds and when. Duplicates do not
    affect the result, so the input can be lots or holdings. The date range bounds the array sizes,
    and Spark prunes the arrays from queries that do not read them.
    """
    positions = aggregate(
        holdings,
        POSITION_KEY,
        first_date="min(snapshot_date)",
        last_date="max(snapshot_date)",
        dates="sort_array(collect_set(snapshot_date))",
    )
    return with_sql_columns(
        positions,
        months=f"array_distinct(transform(dates, day -> {month_start('day')}))",
    )
