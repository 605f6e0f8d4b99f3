"""Read holdings exports: CSV files whose column order can differ from file to file.

`spark.read.csv` applies one column order to a whole folder and cannot read files stored as table
rows. Instead, the task that scans a file parses it with Arrow's CSV reader and emits only the four
required columns. Only oversized files stored in a table are chunked and repartitioned first.
"""

from __future__ import annotations

import csv
from codecs import BOM_UTF8
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession

from fundtide.frames import aggregate, get_parallelism
from fundtide.sources.csv_splits import (
    RecordBuffer,
    group_by_split,
    chunk_file,
    plan_splits,
    split_header,
)
from fundtide.sources.files import InputFolder

# Source column names for the snapshot date, client ID, fund name and units held.
REQUIRED_COLUMNS = ("fecha_contenido", "nuc", "des_produto", "nr_unidades")

# Null markers commonly written by spreadsheets and data tools.
MISSING_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Files above this size are split and read in parallel instead of by a single task.
MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024

_STRING_COLUMNS = ("source_file", *REQUIRED_COLUMNS, "problem")
_PARSED_SCHEMA = (
    ", ".join(f"{name} STRING" for name in _STRING_COLUMNS) + ", cases BIGINT"
)
_PARSED_ARROW_SCHEMA = pa.schema(
    {**dict.fromkeys(_STRING_COLUMNS, pa.string()), "cases": pa.int64()}
)


def _read_required_columns(
    records: bytes, column_names: list[str], error_counts: Counter
) -> pa.Table:
    padded_rows = []

    def handle_invalid_row(row: arrow_csv.InvalidRow) -> str:
        if row.actual_columns > len(column_names):
            error_counts["too_many_fields"] += 1
        else:
            padded_rows.append(
                row.text + "," * (len(column_names) - row.actual_columns) + "\n"
            )
        return "skip"

    required_indices = [str(column_names.index(column)) for column in REQUIRED_COLUMNS]
    table = arrow_csv.read_csv(
        pa.BufferReader(b"\n" + records),
        arrow_csv.ReadOptions(
            column_names=list(map(str, range(len(column_names)))),
            use_threads=False,
            block_size=len(records) + 1,
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=handle_invalid_row
        ),
        arrow_csv.ConvertOptions(
            include_columns=required_indices,
            column_types=dict.fromkeys(required_indices, pa.string()),
            null_values=list(MISSING_VALUES),
            strings_can_be_null=True,
        ),
    )
    if padded_rows:
        return pa.concat_tables(
            [
                table,
                _read_required_columns(
                    "".join(padded_rows).encode(), column_names, error_counts
                ),
            ]
        )
    return table


def _parse_chunks(
    file_name: str, chunks: Iterable[bytes], header: bytes | None = None
) -> Iterator[pa.RecordBatch]:
    """Parse chunks of lines from a record boundary, or from the file start if `header` is None."""
    is_file_start, buffer, error_counts, column_names = (
        header is None,
        RecordBuffer(),
        Counter(),
        [],
    )
    record_chunks = (
        buffer.feed(chunk or b"", is_last=chunk is None)
        for chunk in chain(chunks, [None])
    )
    for text in chain.from_iterable(record_chunks):
        if is_file_start and not header:
            header, text = split_header(text)
        column_names = column_names or next(
            csv.reader(header.decode().splitlines(keepends=True)), []
        )
        if text and set(REQUIRED_COLUMNS) <= set(column_names):
            for batch in _read_required_columns(
                text, column_names, error_counts
            ).to_batches():
                nulls = pa.nulls(len(batch))
                columns = [
                    pa.repeat(file_name, len(batch)),
                    *batch.columns,
                    nulls,
                    nulls,
                ]
                yield pa.record_batch(columns, _PARSED_ARROW_SCHEMA)
    error_counts["unclosed_quote"] = buffer.unclosed
    if not set(REQUIRED_COLUMNS) <= set(column_names):
        error_counts = Counter(missing_header=int(is_file_start))
    error_rows = [
        {"source_file": file_name, "problem": error_type, "cases": n}
        for error_type, n in (+error_counts).items()
    ]
    if error_rows:
        yield pa.RecordBatch.from_pylist(error_rows, _PARSED_ARROW_SCHEMA)


def _sanitise_utf8(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "file_name", "binary(make_valid_utf8(string(content))) AS content"
    )


def _iter_file_contents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for file_name, content in zip(*batch.columns):
            yield file_name.as_py(), content.as_py().removeprefix(BOM_UTF8) + b"\n"


def _parse_whole_files(files_df: DataFrame) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, text in _iter_file_contents(batches):
            yield from _parse_chunks(file_name, [text])

    return _sanitise_utf8(files_df).mapInArrow(parse_partition, _PARSED_SCHEMA)


def _parse_chunked_files(
    files_df: DataFrame, chunk_bytes: int, num_partitions: int
) -> DataFrame:
    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"name": pa.string(), "header": pa.binary(), "piece": pa.binary()}
        )
        for file_name, text in _iter_file_contents(batches):
            for header, chunk in chunk_file(text, chunk_bytes):
                yield pa.record_batch([[file_name], [header], [chunk]], schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, header, chunk in zip(*batch.columns):
                yield from _parse_chunks(
                    file_name.as_py(), [chunk.as_py()], header.as_py()
                )

    chunks_df = _sanitise_utf8(files_df).mapInArrow(
        split_into_chunks, "name STRING, header BINARY, piece BINARY"
    )
    return chunks_df.repartition(num_partitions).mapInArrow(
        parse_partition, _PARSED_SCHEMA
    )


def parse_files(
    files_df: DataFrame, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Parse a table of UTF-8 files into records and error rows, with error counts in `cases`.

    Each record has its `source_file` and the four required columns as strings. Columns are matched
    by exact header name, using the leftmost duplicate. Short records are padded with nulls. `problem`
    is `too_many_fields` or `unclosed_quote` for dropped records, or `missing_header` for a file.

    File sizes are computed eagerly, and files over `max_whole_file_bytes` are split across tasks.
    """
    is_large = f"coalesce(octet_length(content), 0) > {max_whole_file_bytes:d}"
    (total_large_bytes,) = (
        files_df.filter(is_large).selectExpr("sum(octet_length(content))").first()
    )
    if not total_large_bytes:
        return _parse_whole_files(files_df)
    num_partitions = max(
        get_parallelism(files_df), total_large_bytes // MAX_WHOLE_FILE_BYTES
    )
    parsed_large_df = _parse_chunked_files(
        files_df.filter(is_large), max_whole_file_bytes // 8, num_partitions
    )
    return _parse_whole_files(files_df.filter(f"NOT {is_large}")).union(parsed_large_df)


def _skip_leading_bytes(chunks: Iterable[bytes], num_bytes: int) -> Iterator[bytes]:
    for chunk in chunks:
        yield chunk[num_bytes:]
        num_bytes = max(0, num_bytes - len(chunk))


def _parse_splits(lines_df: DataFrame) -> DataFrame:
    broadcast_plan = lines_df.sparkSession.sparkContext.broadcast(
        plan_splits(lines_df.filter("is_split"))
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        headers, skip_bytes, suffixes = broadcast_plan.value
        for (file_name, start), chunks in group_by_split(batches):
            trimmed_chunks = _skip_leading_bytes(
                chunks, skip_bytes.get((file_name, start), 0)
            )
            header = headers[file_name] if start else None
            yield from _parse_chunks(
                file_name,
                chain(trimmed_chunks, [suffixes.get((file_name, start), b"")]),
                header,
            )

    return lines_df.mapInArrow(parse_partition, _PARSED_SCHEMA)


def parse_folder(
    spark: SparkSession,
    path: str,
    pattern: str = "*",
    max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Parse one file or a folder's matching files like `parse_files`. Supports `.gz` and `.bz2`."""

    def is_large_or_compressed(name_col: str, size_col: str) -> str:
        return rf"({size_col} > {max_whole_file_bytes:d} OR {size_col} > 0 AND {name_col} RLIKE r'\.(gz|bz2)\z')"

    folder = InputFolder(spark, path, pattern)
    whole_files_df = folder.files().filter(
        f"NOT {is_large_or_compressed('file_name', 'length')}"
    )
    lines_df = folder.lines(
        is_large_or_compressed("_metadata.file_name", "_metadata.file_size")
    )
    return _parse_whole_files(whole_files_df).union(_parse_splits(lines_df))


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that parsed without errors."""
    return parsed_df.filter("problem IS NULL").drop("problem", "cases")


def summarise_file_errors(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file and error type, with the error count in `cases`."""
    errors_df = parsed_df.filter("problem IS NOT NULL")
    return aggregate(errors_df, ["source_file", "problem"], cases="sum(cases)")
