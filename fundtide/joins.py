"""Join strategy selection based on the measured size of the smaller side."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fundtide.frames import quote_identifier
from fundtide.storage import checkpoint_with_metrics

BROADCAST_BYTES = 16 * 1024 * 1024
# Per-row hash table overhead in bytes, excluding the column values.
_ROW_OVERHEAD = 48


def _estimate_column_bytes(column: str, kind: str) -> str:
    if any(type_name in kind for type_name in ("string", "binary", "struct")):
        return f"coalesce(octet_length(string({column})), 0) + 16"
    return (
        f"coalesce(array_size({column}), 0) * 8 + 16"
        if kind.startswith("array")
        else "8"
    )


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the result with its estimated broadcast size in bytes."""
    row_bytes = " + ".join(
        _estimate_column_bytes(quote_identifier(name), dtype)
        for name, dtype in rows.dtypes
    )
    return checkpoint_with_metrics(
        rows, f"coalesce(sum({row_bytes} + {_ROW_OVERHEAD}), 0)"
    )


def broadcast_if_small(df: DataFrame, size: int, otherwise: str = "merge") -> DataFrame:
    """Add a broadcast hint if `size` is within `BROADCAST_BYTES`, else the `otherwise` hint."""
    if size > BROADCAST_BYTES:
        return df.hint(otherwise)
    return df.coalesce(1).hint("broadcast")


def lookup(summary_df: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size.

    Up to `BROADCAST_BYTES` it is broadcast, which avoids shuffling the large side. Above that,
    both sides are shuffled and joined using the `otherwise` hint. Adaptive query execution can
    then split a skewed key, which it cannot do while the summary's aggregation is fused with the
    join. Without a hint, Spark would either rely on estimates from compressed file sizes, which
    can even broadcast the large side, or decide only after the large side has been shuffled.
    """
    return broadcast_if_small(*materialize_with_size(summary_df), otherwise)
