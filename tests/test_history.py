from datetime import date, datetime, timedelta

import pytest

from fundtide.operators.daily import history, periods
from fundtide.operators.daily.periods import Period
from tests.building import make_daily_lines, day, table
from tests.comparing import assert_rows_equal

GRID_SCHEMA = "source_file STRING, source_row BIGINT, cells ARRAY<STRING>"
JAN_2, JAN_3 = date(2024, 1, 2), date(2024, 1, 3)

RESTATED_ROWS = [
    ("b.xlsx", 12, "1", "20240102", "A", "2", "5"),
    ("b.xlsx", 100, "1", "1/2/2024", "A", "3"),
    ("b.xlsx", 100, "1", "1/2/2024", "A", "3"),
    ("Z.xlsx", 999, "1", "2024-01-02", "A", "1"),
    ("a.xlsx", 13, None, "20240102", None, "1,5"),
    ("é.xlsx", 13, None, "20240102", None, "1.5"),
    ("a.xlsx", 14, "01", "20240103", "A", "9"),
    ("a.xlsx", 15, "1", "20240101", "A", "9"),
]


@pytest.fixture
def grid(spark):
    headers = ["NOME\xa0", " Fecha ", "fecha alta", "patrimonio", None, "%"]
    rows = [
        ("a", 3, ["Fecha de envío"]),
        ("a", 11, [*headers, *[None] * 3, "FUM"]),
        ("a", 12, ["A", "d1", "d2", None, "stray", "1,5", *[None] * 3, "7"]),
        ("a", 13, [*[None] * 9, "beyond"]),
        ("a", 14, ["Total"]),
        ("b", 11, ["FUM", "Día"]),
        ("b", 12, ["1", "d1"]),
        ("c", 12, ["Fecha"]),
    ]
    return table(spark, GRID_SCHEMA, rows * 2)


def test_unions_batches_with_different_schemas(spark):
    typed_df = table(spark, "trade_date DATE, pct DOUBLE", [(JAN_2, 0.5)])
    string_df = table(
        spark, "note STRING, pct STRING, trade_date STRING", [("n", "1,5", "20240103")]
    )
    unioned_df = history.clean_lines(
        history.union_batches(spark, [typed_df, string_df])
    )
    expected = [(JAN_2, 0.5, None), (JAN_3, 1.5, "n")]
    assert_rows_equal(unioned_df.select("trade_date", "pct", "note"), expected)
    assert history.build_history(history.union_batches(spark, [])).columns == list(
        history.HISTORY_COLUMNS
    )


def test_typed_columns_pass_through(spark):
    rows = [(datetime(2024, 1, 2, 23), 2**60 + 1, 0.1, float("nan"))]
    typed_df = table(
        spark, "trade_date TIMESTAMP_NTZ, buys BIGINT, pct DOUBLE, sells DOUBLE", rows
    )
    assert_rows_equal(history.clean_lines(typed_df), [(JAN_2, 2**60 + 1, 0.1, None)])


def test_deduplication_keeps_entire_last_record_by_file_and_row(spark):
    result = history.sort_history(
        history.build_history(make_daily_lines(spark, RESTATED_ROWS))
    )
    assert_rows_equal(
        result.select(*history.KEY_COLUMNS, "net_assets", "buys"),
        [
            ("01", JAN_3, "A", 9.0, None),
            ("1", JAN_2, "A", 3.0, None),
            (None, JAN_2, None, 1.5, None),
        ],
        ordered=True,
    )


def test_deduplication_is_idempotent_and_handles_missing_key_columns(spark):
    deduped_df = history.deduplicate_keep_last(
        history.clean_lines(make_daily_lines(spark, RESTATED_ROWS))
    )
    assert_rows_equal(history.deduplicate_keep_last(deduped_df), deduped_df)
    by_date = history.deduplicate_keep_last(deduped_df.drop("fund_code", "fund"))
    assert_rows_equal(
        by_date.select("trade_date", "source_file"),
        [(JAN_2, "é.xlsx"), (JAN_3, "a.xlsx")],
    )


def test_period_end_defaults_to_today(spark):
    days = [date(2024, 1, 1), JAN_2, date.today(), date.today() + timedelta(days=2)]
    assert_rows_equal(
        history.filter_period(table(spark, "trade_date DATE", zip(days))),
        zip(days[1:3]),
    )


@pytest.mark.parametrize(
    "text", ["20240102", "2024-1-2", "1/2/2024", "2024-02-30", "2024-W01-2", ""]
)
def test_period_bounds_must_be_iso_dates(text):
    with pytest.raises(ValueError):
        Period.of(text)


def test_report_names(spark):
    days = [date(2023, 12, 29), JAN_3, JAN_3, date(2026, 1, 1)]
    dates_df = table(spark, "trade_date DATE", zip(days))
    requested_periods = table(
        spark,
        "period_id BIGINT, start_date DATE, end_date DATE",
        [
            (1,),
            (2, date(1, 1, 1)),
            (3, JAN_2, JAN_2),
            (4, date(2025, 1, 1), date(2023, 1, 1)),
        ],
    )
    resolved_periods = periods.resolve_periods(
        requested_periods, Period.of(end="2025-12-31")
    )
    assert_rows_equal(
        periods.describe_periods(dates_df, resolved_periods),
        [
            (1, JAN_3, JAN_3, True, "Dados_Continuos"),
            (
                2,
                date(2023, 12, 29),
                JAN_3,
                False,
                "Dados_Filtrados_2023-12-29_ate_2024-01-03",
            ),
            (3, None, None, False, "NO_DATA"),
            (4, None, None, False, "NO_DATA"),
        ],
    )
