"""Helpers for building DataFrames from SQL expressions and controlling their partitioning."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

ROWS_PER_TASK = 500_000

_SCAN_TASKS = "spark.sql.files.minPartitionNum"


def aggregate(rows: DataFrame, keys: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the named SQL aggregates."""
    agg_exprs = [expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]
    return rows.groupBy(*keys).agg(*agg_exprs)


def with_sql_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression."""
    return rows.withColumns({name: expr(sql) for name, sql in columns.items()})


def with_sql_columns_no_pushdown(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Like `with_sql_columns`, but block predicate pushdown through the new columns.

    Use this for expensive expressions whose results are filtered or joined on. Spark pushes a
    filter below a projection by inlining the expression, which would parse every value two or
    three times. Filters on a generator's output are not pushed down, so the columns are emitted
    through a single-row generator, which stays inside whole-stage code generation.
    """
    derived_df = with_sql_columns(rows, **columns)
    exploded_df = derived_df.selectExpr(
        "*", f"explode(array(struct({', '.join(columns)}))) AS _once"
    )
    return exploded_df.selectExpr(
        *(
            f"_once.{name}" if name in columns else quote_identifier(name)
            for name in derived_df.columns
        )
    )


def with_global_aggregates(rows: DataFrame, /, **aggregates: str) -> DataFrame:
    """Add whole-table aggregates to every row. Each is a scalar subquery that scans `rows`."""
    subqueries = {
        name: rows.selectExpr(sql).scalar() for name, sql in aggregates.items()
    }
    return rows.withColumns(subqueries)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of the distinct `names`."""
    return spark.createDataFrame(pa.table({column: pa.array(set(names), pa.string())}))


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def get_parallelism(rows: DataFrame) -> int:
    """Return the default parallelism of the DataFrame's Spark context."""
    return rows.sparkSession.sparkContext.defaultParallelism


def get_task_count(df: DataFrame) -> int:
    """Return the partition count of `df` or the default parallelism, whichever is larger."""
    return max(get_parallelism(df), df.rdd.getNumPartitions())


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` ahead of expensive work if at least half the cores would be idle."""
    parallelism = get_parallelism(rows)
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism, *keys)
    )


def repartition_by_row_count(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition about `count` rows by `keys`, targeting `ROWS_PER_TASK` rows per partition.

    Spark sizes tasks by compressed bytes, which can mean many millions of rows per task. After
    this repartition, aggregations and windows within `keys` need no further shuffle and hold only
    their own partition in memory.
    """
    return rows.repartition(
        max(get_parallelism(rows), math.ceil(count / ROWS_PER_TASK)), *keys
    )


@contextmanager
def bounded_scans(stored: DataFrame) -> Iterator[int]:
    """Temporarily limit scans of `stored` to about `ROWS_PER_TASK` rows per task.

    Yields the row count of `stored`. An aggregate that collects values sorts its task's entire
    input before any shuffle, hence the limit. A task still reads at least one row group. The
    setting is session-wide, so it also affects other scans.
    """
    conf = stored.sparkSession.conf
    count = stored.count()
    previous = conf.get(_SCAN_TASKS, None)
    conf.set(
        _SCAN_TASKS,
        max(
            int(previous or 1),
            get_parallelism(stored),
            math.ceil(count / ROWS_PER_TASK),
        ),
    )
    try:
        yield count
    finally:
        if previous is None:
            conf.unset(_SCAN_TASKS)
        else:
            conf.set(_SCAN_TASKS, previous)
