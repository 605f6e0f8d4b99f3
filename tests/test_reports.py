from pathlib import Path

import pytest

from fundtide import cli
from fundtide.operators.daily.history import HISTORY_COLUMNS
from fundtide.plans.lifecycle_report import run_lifecycle_report, write_lifecycle_report
from fundtide.queries import holdings_sql, inputs
from fundtide.sinks.report import Report, count_rows
from fundtide.sources.tables import read_table
from tests.building import HEADERS, business_day, make_workbook, write_folder
from tests.comparing import assert_matches_sql, assert_rows_equal

HOLDINGS_HEADER = "fecha_contenido,nuc,des_produto,nr_unidades\n"


@pytest.fixture
def drop_folder(tmp_path):
    def make_rows(n):
        return [
            [1, str(business_day(n)), "A", 100 + n * n, 1, 2, None, -1, 6 * (n == 3)],
            [2, str(business_day(n)), "B", 200 - n % 3, 2, 1, 1, None, 0.5],
        ]

    files = {f"{n}.xlsx": make_workbook([HEADERS, *make_rows(n)]) for n in range(12)}
    return write_folder(tmp_path / "in", files)


def test_lifecycle_report_tables_match_reference_sql(spark, data_dir, report):
    _, tables = write_lifecycle_report(
        lambda: read_table(spark, data_dir, "holding_lines"), report
    )
    assert len(tables) == 21
    for name in tables:
        assert_matches_sql(
            report.read(name), data_dir, getattr(holdings_sql, name.upper())
        )


def test_lifecycle_report_is_overwritten_when_input_is_empty(spark, tmp_path, capsys):
    export_path = tmp_path / "holdings.csv"
    export_path.write_text(f"{HOLDINGS_HEADER}20240131,1,A,1\n20240229,1,B,1\n")
    cli.main(
        [
            "lifecycle",
            str(export_path),
            str(tmp_path),
            "--name",
            "life",
            "--cutoff",
            "2024-01-31",
        ]
    )
    assert f"{tmp_path}/life/csv" in capsys.readouterr().out
    movements_df = Report(spark, tmp_path, "life").read("tag_movements")
    assert dict(movements_df.select("fund", "tag").collect()) == {
        "A": "sell",
        "B": "buy",
    }

    export_path.write_text(HOLDINGS_HEADER)
    report, tables = run_lifecycle_report(spark, export_path, tmp_path, name="life")
    non_empty_counts = {
        name: row_count for name, row_count in count_rows(tables).collect() if row_count
    }
    assert non_empty_counts == {"funds_per_client_kpis": 5, "combination_count": 1}
    assert {
        path.parent.name for path in Path(report.csv_path).glob("*/*.csv")
    } == tables.keys()


def test_cli_forwards_options_to_reports(spark, tmp_path):
    rows = [
        ["Nome", "Fecha", "Patrimonio"],
        *(["A", str(business_day(n)), n] for n in range(11)),
    ]
    input_dir = write_folder(
        tmp_path / "in", {"a.xlsm": make_workbook([["title"], *rows])}
    )
    options = (
        "--pattern *.xlsm --columns A:C --skip-rows 11 --horizon 2 --name desk".split()
    )
    cli.main(["forecast", input_dir, str(tmp_path), "A", *options])
    cli.main(
        [
            "daily",
            input_dir,
            str(tmp_path),
            *options,
            "--end",
            "2024-01-09",
            "--evolution",
            "A",
        ]
    )
    report = Report(spark, tmp_path, "desk")
    assert (
        report.read("fund_forecast").count()
        == report.read("fund_evolution").count()
        == 2
    )


def test_cli_watch_ingests_existing_files(spark, drop_folder, tmp_path, capsys):
    cli.main(["watch", drop_folder, str(tmp_path / "state")])
    assert "History rows: 24" in capsys.readouterr().out


def test_cli_query_writes_table_and_csv(spark, data_dir, tmp_path):
    cli.main(["query", "correlation_matrix_wide", data_dir, str(tmp_path), "--csv"])
    report = Report(spark, tmp_path, "queries")
    result_df = report.read("correlation_matrix_wide")
    assert result_df.count() == len(result_df.columns) - 1 > 0
    assert_rows_equal(report.read_csv("correlation_matrix_wide", result_df), result_df)


def test_cli_query_applies_date_range(spark, data_dir, tmp_path):
    period_args = "--start 2024-02-05 --end 2024-02-07".split()
    cli.main(["query", "filter_period", data_dir, str(tmp_path), *period_args])
    result_df = Report(spark, tmp_path, "queries").read("filter_period")
    date_bounds = result_df.selectExpr(
        "string(min(trade_date))", "string(max(trade_date))"
    ).first()
    assert list(date_bounds) == period_args[1::2]
    assert inputs.get_session_period(spark) == inputs.DEFAULT_PERIOD
