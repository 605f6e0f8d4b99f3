"""Analysis periods and report naming."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from fundtide.frames import aggregate, with_sql_columns
from fundtide.joins import lookup

# The start date of the daily series, and the report names that users expect.
DEFAULT_START = date(2024, 1, 2)
CONTINUOUS_NAME = "Dados_Continuos"
FILTERED_NAME = "Dados_Filtrados_%s_ate_%s"
NO_DATA_NAME = "NO_DATA"


def as_date(day: date | str) -> date:
    """Convert a date or a strict yyyy-MM-dd string to a plain `date`."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"Expected a date as yyyy-MM-dd, got {day!r}")
    return date.fromisoformat(day)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`. `end` defaults to today."""

    start: date = DEFAULT_START
    end: date = field(default_factory=date.today)

    @classmethod
    def of(
        cls, start: date | str | None = None, end: date | str | None = None
    ) -> Period:
        """Create a period from dates or yyyy-MM-dd strings. None selects the default bound."""
        bounds = {"start": start, "end": end}
        return cls(
            **{name: as_date(day) for name, day in bounds.items() if day is not None}
        )

    def contains(self, day: str) -> str:
        """Return a SQL predicate that checks whether the date expression `day` is in the period."""
        return f"{day} BETWEEN DATE '{self.start}' AND DATE '{self.end}'"


def resolve_periods(periods: DataFrame, default: Period) -> DataFrame:
    """Fill null `start_date` and `end_date` values in a table of periods from `default`."""
    return with_sql_columns(
        periods,
        start_date=f"coalesce(start_date, DATE '{default.start}')",
        end_date=f"coalesce(end_date, DATE '{default.end}')",
    )


def join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each row to every period that contains its `trade_date`, adding `period_id`.

    Periods are exploded by calendar year, which turns the range join into an equi-join.
    """
    period_years = periods.filter("start_date <= end_date").selectExpr(
        "*", "explode(sequence(year(start_date), year(end_date))) AS period_year"
    )
    join_condition = expr(
        "year(trade_date) = period_year AND trade_date BETWEEN start_date AND end_date"
    )
    return df.join(lookup(period_years), join_condition).select(
        "period_id", *df.columns
    )


def _add_report_names(date_ranges: DataFrame, continuous_name: str) -> DataFrame:
    is_continuous = f"first_date IS NOT NULL AND start_date = DATE '{DEFAULT_START}'"
    fallback_name = expr(
        f"if(first_date IS NULL, '{NO_DATA_NAME}', "
        f"format_string('{FILTERED_NAME}', string(first_date), string(last_date)))"
    )
    name = when(col("is_continuous"), continuous_name).otherwise(fallback_name)
    return with_sql_columns(date_ranges, is_continuous=is_continuous).withColumn(
        "report_name", name
    )


def describe_periods(
    df: DataFrame, periods: DataFrame, continuous_name: str = CONTINUOUS_NAME
) -> DataFrame:
    """Return each period's first and last date with data, and its report name.

    A period that begins on the default start date is *continuous* and keeps the same name as data
    is added. Other periods are named after the date range that their data actually covers.
    """
    period_dates = join_periods(df.select("trade_date").distinct(), periods)
    bounds = aggregate(
        period_dates,
        ["period_id"],
        first_date="min(trade_date)",
        last_date="max(trade_date)",
    )
    return _add_report_names(
        periods.join(bounds, "period_id", "left"), continuous_name
    ).select("period_id", "first_date", "last_date", "is_continuous", "report_name")


def report_name(
    history: DataFrame, period: Period, continuous_name: str = CONTINUOUS_NAME
) -> str | None:
    """Return the report name for a single period's history, or None if the history is empty."""
    bounds = aggregate(
        history, [], first_date="min(trade_date)", last_date="max(trade_date)"
    )
    date_range = with_sql_columns(bounds, start_date=f"DATE '{period.start}'")
    row = _add_report_names(date_range, continuous_name).first()
    return row.report_name if row.first_date else None
