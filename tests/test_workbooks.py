from datetime import date

import pytest

from fundtide.operators.daily.history import HISTORY_COLUMNS
from fundtide.queries import cleaning
from tests.building import HEADERS, sheet_rows_xml, make_workbook
from tests.comparing import assert_rows_equal

# The corrupt files are synthetic test data.
DROP_FOLDER_FILES = {
    "a.xlsx": make_workbook(
        [
            HEADERS,
            [7, 20240102, "A", 100, 1, 2, None, -1, 0.5],
            [7, "2024-01-03", "A", "1 234,5"],
            [7, 20231229, "A", 1],
            ["Total", None, None, 9],
        ]
    ),
    "b (cópia) 10%+.xlsx": make_workbook(
        [
            [" Nome\xa0", "FECHA", "Moneda", "FUM", "Patrimonio"],
            ["A", "1/2/2024", "EUR", "7", 101.5],
        ]
    ),
    "no_date.xlsx": make_workbook([["FUM", "Día"], [7, 20240104]]),
    "blank.xlsx": make_workbook([]),
    "cut.xlsx": make_workbook([HEADERS, [7, 20240105]])[:300],
    "half.xlsx": make_workbook(
        sheet_rows_xml([HEADERS, [7, 20240105]]) + "<row><c></row>"
    ),
    "zero ñ.xlsx": b"",
    "z.XLSX": make_workbook([HEADERS, [7, 20240102, "A", 0]]),
}


def test_folder_scan_row_counts_match_file_audit(spark, data_dir):
    loaded_files_df = cleaning.daily_file_audit(spark, data_dir).filter("data_rows > 0")
    scanned_df = (
        cleaning.xlsx_folder_scan(spark, data_dir)
        .select("source_file", "source_row")
        .distinct()
    )
    row_counts_df = scanned_df.groupBy(
        scanned_df.source_file.alias("file_name")
    ).count()
    assert_rows_equal(
        row_counts_df.join(loaded_files_df, "file_name", "semi"),
        loaded_files_df.select("file_name", "data_rows"),
    )
