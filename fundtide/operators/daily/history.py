"""Parse, filter and deduplicate raw lines into the fund history."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fundtide.frames import (
    aggregate,
    with_sql_columns,
    with_sql_columns_no_pushdown,
    create_empty_df,
    quote_identifier,
)
from fundtide.functions.numbers import finite
from fundtide.functions.parsing import parse_date, parse_number
from fundtide.operators.daily.periods import Period

KEY_COLUMNS = ("fund_code", "trade_date", "fund")
MEASURE_COLUMNS = ("net_assets", "buys", "sells", "net_inflow", "net_outflow", "pct")
HISTORY_COLUMNS = (*KEY_COLUMNS, *MEASURE_COLUMNS)
# Source of each line. Deduplication keeps the row that sorts last on these columns.
LINEAGE_COLUMNS = ("source_file", "source_row")


def union_batches(spark: SparkSession, batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, casting history columns to string. Missing columns are null."""
    fields_ddl = ", ".join(f"{name} STRING" for name in HISTORY_COLUMNS)
    empty_df = create_empty_df(
        spark, f"source_file STRING, source_row BIGINT, {fields_ddl}"
    )
    string_batches = (
        with_sql_columns(
            batch,
            **{
                name: f"string({name})"
                for name in HISTORY_COLUMNS
                if name in batch.columns
            },
        )
        for batch in batches
    )
    return reduce(
        lambda left, right: left.unionByName(right, True), string_batches, empty_df
    )


def clean_measures(lines: DataFrame) -> DataFrame:
    """Parse string measures, and replace NaN and infinite values in numeric ones with null."""
    cleaners = {"string": parse_number, "double": finite, "float": finite}
    cleaned_exprs = {
        name: cleaners[dtype](name)
        for name, dtype in lines.dtypes
        if name in MEASURE_COLUMNS and dtype in cleaners
    }
    return with_sql_columns(lines, **cleaned_exprs)


def clean_trade_dates(lines: DataFrame) -> DataFrame:
    """Parse `trade_date` and drop lines where it is missing or invalid."""
    is_temporal = dict(lines.dtypes)["trade_date"].startswith(("date", "timestamp"))
    if is_temporal:
        parsed = with_sql_columns(lines, trade_date="date(trade_date)")
    else:
        parsed = with_sql_columns_no_pushdown(
            lines, trade_date=parse_date("string(trade_date)")
        )
    return parsed.filter("trade_date IS NOT NULL")


def filter_period(df: DataFrame, period: Period | None = None) -> DataFrame:
    """Filter rows to `period`, which defaults to the start of the series through today."""
    return df.filter((period or Period()).contains("trade_date"))


def clean_lines(lines: DataFrame, period: Period | None = None) -> DataFrame:
    """Parse lines and filter to `period`, without deduplicating. Supports streaming input."""
    return clean_measures(filter_period(clean_trade_dates(lines), period))


def deduplicate_keep_last(df: DataFrame) -> DataFrame:
    """Keep the last row for each key, ordered by source file name and then row number.

    The entire row is kept, including nulls. Null keys compare equal, and key columns missing from
    the input are ignored. Using an aggregate removes duplicates map-side, before the shuffle.
    """
    key_columns = [name for name in KEY_COLUMNS if name in df.columns]
    value_columns_sql = ", ".join(
        quote_identifier(name) for name in df.columns if name not in key_columns
    )
    last_row_expr = (
        f"max_by(struct({value_columns_sql}), struct({', '.join(LINEAGE_COLUMNS)}))"
    )
    # Spark uses a sort-based aggregate here, and a leading hash sorts faster than string keys.
    hashed = with_sql_columns(df, _hash=f"xxhash64({', '.join(key_columns)})")
    deduplicated = aggregate(hashed, ["_hash", *key_columns], _last=last_row_expr)
    return deduplicated.selectExpr(
        *(
            name if name in key_columns else f"_last.{quote_identifier(name)}"
            for name in df.columns
        )
    )


def build_history(lines: DataFrame, period: Period | None = None) -> DataFrame:
    """Build the unsorted history for `period`, keeping all but the lineage columns."""
    return deduplicate_keep_last(clean_lines(lines, period)).drop(*LINEAGE_COLUMNS)


def sort_history(history: DataFrame) -> DataFrame:
    """Sort the history for display by fund code, trade date and fund name, with nulls last."""
    return history.orderBy(
        *(history[k].asc_nulls_last() for k in KEY_COLUMNS if k in history.columns)
    )
