"""Distributed row numbers, cumulative sums, dense ranks and exact quantiles over a whole table.

An unpartitioned window, or Spark's exact `percentile`, would send every row through a single task.
Instead, the table is range-partitioned and sorted, each partition is processed independently, and
a per-partition summary provides the offset from the preceding partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup
from fundtide.storage import checkpoint


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort `df`, adding the partition ID (`_slice`) and an `_id` consecutive within each partition.

    Range boundaries are sampled, so the result is checkpointed: a retried task must see the same
    partitions that the summary was computed from.
    """
    sorted_df = df.orderBy(*order_by)
    return checkpoint(
        with_sql_columns(
            sorted_df,
            _slice="spark_partition_id()",
            _id="monotonically_increasing_id()",
        )
    )


def _partition_lookup_sql(values: dict[int, int]) -> str:
    """Return a SQL expression that looks up the current partition's entry in `values`."""
    literals = (
        f"{values.get(partition_id, 0)}L"
        for partition_id in range(max(values, default=0) + 1)
    )
    return f"array({', '.join(literals)})[_slice]"


def add_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort `df` and prepend a 1-based row number column. `order_by` must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_stats = aggregate(
        sorted_df, ["_slice"], size="count(*)", first_id="min(_id)"
    ).collect()
    offsets, preceding_rows = {}, 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    return sorted_df.selectExpr(
        f"_id + {_partition_lookup_sql(offsets)} AS {output_col}",
        "* EXCEPT (_slice, _id)",
    )


def add_exclusive_cumsum(
    df: DataFrame, order_by: Sequence[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of the integer `weight_col` over all preceding rows in `order_by` order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    offsets, total = {}, 0
    for partition_id, partition_sum in sorted(
        aggregate(sorted_df, ["_slice"], size=f"sum({weight_col})").collect()
    ):
        offsets[partition_id] = total
        total += partition_sum
    local_cumsum = f"sum({weight_col}) OVER (PARTITION BY _slice ORDER BY _id ROWS UNBOUNDED PRECEDING)"
    exclusive_cumsum = (
        f"{_partition_lookup_sql(offsets)} + {local_cumsum} - {weight_col}"
    )
    return sorted_df.selectExpr(
        "* EXCEPT (_slice, _id)", f"{exclusive_cumsum} AS {output_col}"
    )


def add_dense_rank(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the ascending dense rank of the non-null `value_col` within each `group_cols` group.

    The remaining columns are appended to the sort key, so even a heavily skewed value is split
    across partitions. A value that spans a partition boundary is counted once.
    """
    other_cols = [
        column for column in df.columns if column not in (*group_cols, value_col)
    ]
    sorted_df = _range_partition_and_sort(df, [*group_cols, value_col, *other_cols])
    partition_keys = [*group_cols, "_slice"]
    group_window = f"OVER (PARTITION BY {', '.join(group_cols)} ORDER BY _slice)"
    local_window = (
        f"OVER (PARTITION BY {', '.join(partition_keys)} ORDER BY {value_col})"
    )

    partition_stats = aggregate(
        sorted_df,
        partition_keys,
        size=f"count(DISTINCT {value_col})",
        low=f"min({value_col})",
        high=f"max({value_col})",
    )
    offsets = with_sql_columns(
        partition_stats, fresh=f"size - int(low <=> lag(high) {group_window})"
    ).selectExpr(*partition_keys, f"sum(fresh) {group_window} - size AS _before")
    ranked = with_sql_columns(sorted_df, _local=f"dense_rank() {local_window}").join(
        lookup(offsets), partition_keys
    )
    return ranked.select(*df.columns, expr(f"_before + _local AS {output_col}"))


def exact_quantiles(histogram: DataFrame, probabilities: dict[str, float]) -> DataFrame:
    """Return one row of named quantiles from a histogram of distinct `value`s and their `weight`s.

    The quantile for probability p is at position p * (n - 1) in the sorted values, with linear
    interpolation.
    """
    sorted_df = _range_partition_and_sort(histogram, ["value"])
    index_ranges, total = {}, 0
    for partition_id, weight in sorted(
        aggregate(sorted_df, ["_slice"], weight="sum(weight)").collect()
    ):
        index_ranges[partition_id] = range(total, total + weight)
        total += weight

    def value_at_sql(index: int) -> str:
        return f"min(value) FILTER (WHERE reached > {index})"

    quantile_exprs, target_indices = {}, set()
    for name, probability in probabilities.items():
        position = probability * (total - 1)
        lower = math.floor(position)
        upper = math.ceil(position)
        target_indices |= {lower, upper}
        delta_expr = f"({value_at_sql(upper)} - {value_at_sql(lower)})"
        quantile_exprs[name] = (
            f"{value_at_sql(lower)} + {delta_expr} * {position - lower!r}D"
        )

    offsets = {
        pid: indices.start
        for pid, indices in index_ranges.items()
        if any(i in indices for i in target_indices)
    }
    local_cumsum = "sum(weight) OVER (PARTITION BY _slice ORDER BY value)"
    pruned_df = sorted_df.filter(col("_slice").isin(*offsets))
    return aggregate(
        with_sql_columns(
            pruned_df, reached=f"{_partition_lookup_sql(offsets)} + {local_cumsum}"
        ),
        [],
        **quantile_exprs,
    )
