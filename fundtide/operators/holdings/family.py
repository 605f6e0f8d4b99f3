"""Balance statistics for a fund family: the funds whose names contain a given substring."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from fundtide.frames import aggregate, with_sql_columns
from fundtide.functions.numbers import round_for_comparison
from fundtide.operators.ordering import exact_quantiles
from fundtide.storage import checkpoint_with_metrics

DEFAULT_FAMILY = "bpi"
_QUANTILES = {"min": 0.0, "25%": 0.25, "50%": 0.5, "75%": 0.75, "max": 1.0}


def select_family(
    rows: DataFrame, text: str = DEFAULT_FAMILY, column: str = "fund"
) -> DataFrame:
    """Filter to rows whose fund name contains `text`, ignoring case.

    Set `column` to filter raw lines instead, which avoids parsing the lines of other funds.
    """
    char_classes = (f"[{re.escape(char.lower() + char.upper())}]" for char in text)
    return rows.filter(col(column).rlike("".join(char_classes)))


def _unpivot_statistics(statistics: DataFrame) -> DataFrame:
    return statistics.unpivot([], statistics.columns, "stat", "value")


def describe_units(holdings: DataFrame) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of units.

    The result has one row per statistic (eight in total), or no rows if the input is empty.
    """
    # Checkpoint balances before grouping by them: a recomputed sum can differ in its last digit.
    values, count, mean, std = checkpoint_with_metrics(
        holdings.selectExpr("units AS value"),
        "count(*)",
        "avg(value)",
        "stddev_samp(value)",
    )
    moments = {"count": count, "mean": mean, "std": std}
    quantiles = exact_quantiles(
        aggregate(values, ["value"], weight="count(*)"), _QUANTILES
    )
    moment_columns = (
        lit(value).cast("double").alias(name) for name, value in moments.items()
    )
    return _unpivot_statistics(quantiles.dropna().select(*moment_columns, "*"))


def volume_by_date(holdings: DataFrame) -> DataFrame:
    """Return the total units per snapshot date, sorted by date."""
    return aggregate(holdings, ["snapshot_date"], units="sum(units)").orderBy(
        "snapshot_date"
    )


def unit_extremes(holdings: DataFrame) -> DataFrame:
    """Return three rows: the most common balance and the dates of highest and lowest volume.

    Ties are broken by smallest balance and earliest date. Empty input produces no rows.
    """
    frequencies = aggregate(
        with_sql_columns(holdings, units=round_for_comparison("units")),
        ["units"],
        n="count(*)",
    )
    mode = frequencies.orderBy(desc("n"), "units").limit(1)

    def argmin_sql(sort_expr: str) -> str:
        return f"min(struct({round_for_comparison(sort_expr)}, snapshot_date, units))"

    extremes = aggregate(
        volume_by_date(holdings), [], high=argmin_sql("-units"), low=argmin_sql("units")
    )
    return mode.selectExpr("'mode' AS stat", "units", "date(NULL) AS date").union(
        extremes.filter("high IS NOT NULL").selectExpr(
            "stack(2, 'date_max_volume', high.units, high.snapshot_date, "
            "'date_min_volume', low.units, low.snapshot_date)"
        )
    )
