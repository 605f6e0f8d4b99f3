"""An independent, naive reader of daily workbooks, used as a reference implementation in tests."""

from __future__ import annotations

import io
import re
import zipfile
from contextlib import suppress
from datetime import date, datetime, timedelta
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.building import HEADERS

_DATE_FORMAT_IDS = {*range(14, 23), 45, 46, 47}
_DATE_FORMATS_BY_PATTERN = {
    r"\d{8}": "%Y%m%d",
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
}


def _read_first_sheet(content: bytes) -> dict[int, dict[int, object]]:
    """Return the text, float and date cells of columns A to I, keyed by row and column number."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_all(part: str, path: str) -> list[ElementTree.Element]:
        xml = archive.read(part) if part in archive.namelist() else "<none/>"
        return ElementTree.fromstring(xml).findall(path.replace("/", "/{*}"))

    def get_text(item: ElementTree.Element) -> str:
        return "".join(
            t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )

    def is_date_format(format_id: str) -> bool:
        stripped_code = re.sub(
            r'"[^"]*"|\[[^\]]*\]|\\.', "", format_codes.get(format_id, "")
        )
        return int(format_id) in _DATE_FORMAT_IDS or bool(
            re.search("(?i)[dmy]", stripped_code)
        )

    format_codes = {
        f.get("numFmtId"): f.get("formatCode")
        for f in find_all("xl/styles.xml", "./numFmts/*")
    }
    is_date_style = [
        is_date_format(xf.get("numFmtId"))
        for xf in find_all("xl/styles.xml", "./cellXfs/xf")
    ]
    shared_strings = list(map(get_text, find_all("xl/sharedStrings.xml", "./si")))
    date1904_flags = {
        entry.get("date1904") for entry in find_all("xl/workbook.xml", "./workbookPr")
    }
    epoch = date(1904, 1, 1) if date1904_flags & {"1", "true"} else date(1899, 12, 30)
    sheet = find_all("xl/workbook.xml", "./sheets/sheet")[0]
    (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
    (relationship,) = find_all(
        "xl/_rels/workbook.xml.rels", f"./Relationship[@Id='{rel_id}']"
    )

    rows = {}
    for cell in find_all(
        "xl/" + relationship.get("Target").removeprefix("/xl/"), "./sheetData/row/c"
    ):
        cell_type, value = cell.get("t", "n"), cell.findtext("{*}v")
        if cell_type == "inlineStr":
            value = get_text(cell.find("{*}is"))
        elif value and cell_type in "sb":
            value = (shared_strings if cell_type == "s" else ["FALSE", "TRUE"])[
                int(value)
            ]
        elif value and cell_type == "n":
            is_date = cell.get("s") and is_date_style[int(cell.get("s"))]
            value = epoch + timedelta(int(float(value))) if is_date else float(value)
        cell_ref = re.fullmatch(r"([A-I])(\d+)", cell.get("r"))
        if cell_ref and cell_type != "e" and value not in (None, ""):
            rows.setdefault(int(cell_ref[2]), {})[ord(cell_ref[1]) - 64] = value
    return rows


def read_sheets(data_dir: str) -> list[tuple[str, dict, dict]]:
    """Return the file name, text headers and data rows of each readable workbook, sorted by name."""
    sheets = []
    for file in pq.read_table(f"{data_dir}/daily_workbooks.parquet").to_pylist():
        with suppress(zipfile.BadZipFile, ElementTree.ParseError, IndexError):
            rows = _read_first_sheet(file["content"])
            headers = {
                column: h
                for column, h in rows.get(11, {}).items()
                if isinstance(h, str)
            }
            sheets.append(
                (
                    file["file_name"],
                    headers,
                    {n: rows[n] for n in sorted(rows) if n > 11},
                )
            )
    return sorted(sheet for sheet in sheets if sheet[0].endswith(".xlsx"))


def _to_text(value) -> str | None:
    is_whole = isinstance(value, float) and value.is_integer()
    return None if value is None else str(int(value) if is_whole else value)


def _parse_number(value) -> float | None:
    text = str(value).replace(",", ".").replace(" ", "")
    return (
        float(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d\d?)?", text)
        else None
    )


def _parse_date(value) -> date | None:
    text = (_to_text(value) or "").strip(" ").replace("T", " ")
    for pattern, date_format in _DATE_FORMATS_BY_PATTERN.items():
        with suppress(ValueError):
            if re.fullmatch(pattern, text):
                return datetime.strptime(text, date_format).date()
    return None


def history(data_dir: str) -> tuple[list[tuple], list[dict]]:
    """Return the last nine-field row per key in 2024-2025, and its extra cells keyed by header."""
    latest_by_key = {}
    for _, headers, rows in read_sheets(data_dir):
        known_columns, extra_columns = {}, {}
        for column, header in sorted(headers.items()):
            name = re.sub(r"(?is)^fecha.*", HEADERS[1], header.strip())
            name = re.sub(r"(?i)^(nombre|nome|nomb|nombre do fundo)$", HEADERS[2], name)
            if name not in HEADERS or known_columns.setdefault(name, column) != column:
                extra_columns.setdefault(header.strip(), column)
        for cells in rows.values():
            code, day, fund, *measures = (
                cells.get(known_columns.get(name)) for name in HEADERS
            )
            key = _to_text(code), _parse_date(day), _to_text(fund)
            if key[1] and date(2024, 1, 2) <= key[1] <= date(2025, 12, 31):
                extras = {
                    header: cells.get(column)
                    for header, column in extra_columns.items()
                }
                latest_by_key[key] = (*key, *map(_parse_number, measures)), extras
    return [row for row, _ in latest_by_key.values()], [
        extras for _, extras in latest_by_key.values()
    ]
