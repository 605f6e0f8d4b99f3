"""Builders for small test inputs. All funds, clients and figures in the tests are synthetic."""

from __future__ import annotations

import io
import random
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundtide.operators.daily.history import HISTORY_COLUMNS, MEASURE_COLUMNS

HEADERS = [
    "FUM",
    "Fecha Operación",
    "NOMBRE",
    "Patrimonio",
    "COM",
    "VEN",
    "COM > VEN",
    "COM < VEN",
    "%",
]
MONDAY = date(2024, 1, 8)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def day(offset: int) -> date:
    return MONDAY + timedelta(days=offset)


def business_day(offset: int) -> date:
    return day(offset + 2 * (offset // 5))


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, filling omitted trailing values with nulls."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_daily_lines(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create daily lines from tuples of source file, sheet row and the nine string fields."""
    fields_ddl = ", ".join(f"{name} STRING" for name in HISTORY_COLUMNS)
    return table(spark, f"source_file STRING, source_row BIGINT, {fields_ddl}", rows)


def history(
    spark: SparkSession,
    rows: Iterable[Sequence],
    measures: Sequence[str] = MEASURE_COLUMNS,
) -> DataFrame:
    """Create a fund history from tuples of fund code, trade date, fund and the measures."""
    measures_ddl = "".join(f", {name} DOUBLE" for name in measures)
    return table(
        spark, f"fund_code STRING, trade_date DATE, fund STRING{measures_ddl}", rows
    )


def make_asset_history(
    spark: SparkSession, assets_by_fund: dict[str, Iterable[float | None]]
) -> DataFrame:
    """Create a history with each fund's net assets on consecutive business days."""
    rows = [
        ("1", business_day(offset), fund, value)
        for fund, values in assets_by_fund.items()
        for offset, value in enumerate(values)
    ]
    return history(spark, rows, ["net_assets"])


def holding_lines(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create holdings lines from string tuples of date, client, fund and units."""
    schema = (
        "fecha_contenido STRING, nuc STRING, des_produto STRING, nr_unidades STRING"
    )
    return table(spark, schema, rows)


def random_holding_lines(seed: int, num_rows: int = 400) -> list[tuple[str, ...]]:
    """Generate lines with duplicates, gaps, zeros, mid-month dates and dates spanning the cutoff."""
    rng = random.Random(seed)
    dates = "20231031 20231130 20231231 20240115 20240131 20240229 20240430 20240531".split()
    return [
        (
            rng.choice(dates),
            str(rng.choice([1, rng.randrange(40), rng.randrange(40)])),
            rng.choice("ABCDE"),
            rng.choice(["0", "1", "1", "2,5", "-1", "bad"]),
        )
        for _ in range(num_rows)
    ]


class RawCell(str):
    """Raw XML for a cell's attributes and content, such as `t="b"><v>1</v>`."""


def _cell_xml(address: str, value) -> str:
    if isinstance(value, RawCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
    return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'


def sheet_rows_xml(rows: Iterable[Sequence], first_row: int = 11) -> str:
    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            _cell_xml(f"{chr(65 + col_index)}{row_number}", value)
            for col_index, value in enumerate(row)
        )
        + "</row>"
        for row_number, row in enumerate(rows, first_row)
    )


def make_workbook(
    rows: Iterable[Sequence] | str,
    *,
    strings: Sequence[str] = (),
    formats: Sequence[int | str] = (),
    from_1904: bool = False,
) -> bytes:
    """Build an XLSX file with `rows` from row 11 of the first sheet, stored second in the archive.

    Style n + 1 uses `formats[n]`, which is a built-in format ID or a custom format code.
    """

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        relationships = (
            f'<Relationship Id="r{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(relationships)}</Relationships>"

    def build_part_xml(tag: str, body: str) -> str:
        return f'<{tag} xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{body}</{tag}>'

    format_ids = [
        code if isinstance(code, int) else 164 + n for n, code in enumerate(formats)
    ]
    custom_formats = "".join(
        f'<numFmt numFmtId="{format_id}" formatCode={quoteattr(code)}/>'
        for format_id, code in zip(format_ids, formats)
        if isinstance(code, str)
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in [0, *format_ids])
    first_sheet = rows if isinstance(rows, str) else sheet_rows_xml(rows)
    second_sheet = sheet_rows_xml([["x"], ["y"]])
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": build_part_xml(
            "workbook",
            f'<workbookPr date1904="{from_1904:d}"/>'
            '<sheets><sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets>',
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_part_xml(
            "worksheet", f"<sheetData>{second_sheet}</sheetData>"
        ),
        "xl/worksheets/sheet2.xml": build_part_xml(
            "worksheet", f"<sheetData>{first_sheet}</sheetData>"
        ),
        "xl/styles.xml": build_part_xml(
            "styleSheet",
            f"<numFmts>{custom_formats}</numFmts><cellXfs>{styles}</cellXfs>",
        ),
        "xl/sharedStrings.xml": build_part_xml(
            "sst", "".join(f"<si>{item}</si>" for item in strings)
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_files_df(spark: SparkSession, files: dict[str, bytes]) -> DataFrame:
    return table(spark, "file_name STRING, content BINARY", files.items())


def write_folder(folder, files: dict[str, bytes]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)
