"""Check the daily job's output values on a hand-computed example and on the landed workbooks."""

import csv
from datetime import date
from pathlib import Path
from statistics import stdev
from fundtide.queries import cleaning
from tests import plain_workbooks
from tests.comparing import assert_rows_equal


def read_exported_csv(report, table_name):
    """Return the header followed by the records from all of a table's CSV part files."""
    files = sorted(Path(report.csv_path, table_name).glob("*.csv"))
    parts = [
        list(csv.reader(file.read_text("utf-8-sig").splitlines())) for file in files
    ]
    return [parts[0][0], *(record for part in parts for record in part[1:])]


def test_scanned_cells_match_reference_reader(spark, data_dir):
    expected = [
        (file_name, row, column, headers.get(column))
        + tuple(
            value if isinstance(value, value_type) else None
            for value_type in (str, float, date)
        )
        for file_name, headers, rows in plain_workbooks.read_sheets(data_dir)
        for row, cells in rows.items()
        for column, value in cells.items()
    ]
    assert_rows_equal(cleaning.xlsx_folder_scan(spark, data_dir), expected)


def test_ingested_history_matches_reference_reader(spark, data_dir):
    expected, _ = plain_workbooks.history(data_dir)
    assert_rows_equal(cleaning.ingest_daily_workbooks(spark, data_dir), expected)
