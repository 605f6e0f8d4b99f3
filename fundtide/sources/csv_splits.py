"""Read a large CSV file in parallel, even when quoted fields contain line breaks.

Spark's multiline CSV reader assigns such a file to a single task. This module reads it as lines,
using the usual input splits. A first pass finds the few splits that start mid-record and reassigns
the rest of that record to the split where it started. No text is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

# A quoted field can be any length if its closing quote is followed by a comma or line ending. If
# other text follows, an opening quote more than this many bytes earlier is treated as a stray quote.
MAX_RECORD_BYTES = 1 << 20

_QUOTED_CONTENT_PATTERN = rb'(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = rb'"(?:%s"(?=[,\r\n])|(?:[^"]|""){0,%d}+"(?!"))' % (
    _QUOTED_CONTENT_PATTERN,
    MAX_RECORD_BYTES,
)
# A quote opens a quoted field only at the start of that field.
_FIELDS_PATTERN = (
    rb'(?:[^"\n]++|(?<![^,\r\n])%s|(?<=[^,\r\n])")*+' % _QUOTED_FIELD_PATTERN
)
_ONE_RECORD = re.compile(_FIELDS_PATTERN + b"\n")
_ALL_RECORDS = re.compile(b"(?:%s\n)*+" % _FIELDS_PATTERN)
_OPEN_RECORD = re.compile(b'%s"%s' % (_FIELDS_PATTERN, _QUOTED_CONTENT_PATTERN))
_STAYS_OPEN = re.compile(_QUOTED_CONTENT_PATTERN)
_QUOTED_FIELD_END_RE = re.compile(rb'%s"[,\r\n]' % _QUOTED_CONTENT_PATTERN)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "start": pa.int64(),
        "header": pa.binary(),
        # Whether the split ends inside quotes, for each possible initial quote state.
        "open_if_outside": pa.bool_(),
        "open_if_inside": pa.bool_(),
        # Assuming it starts inside quotes: the size of the leading record fragment (null if
        # malformed), whether it ends the record, and whether other text follows the closing quote.
        "head": pa.int64(),
        "closes": pa.bool_(),
        "is_stray": pa.bool_(),
    }
)
_RESOLVED_SPLIT_SCHEMA = _SPLIT_SUMMARY_SCHEMA.append(pa.field("owner", pa.int64()))


class RecordBuffer:
    """Reassemble consecutive chunks of complete lines into chunks of complete CSV records."""

    def __init__(self, pending: bytes = b""):
        self.rest = pending
        self.unclosed = 0
        self._held = None

    def feed(self, lines: bytes, is_last: bool = False) -> Iterator[bytes]:
        """Yield the records completed by `lines`. Count and skip lines with an unclosed quote.

        Lines after an open quote are spooled to disk until it is known whether they form one field.
        """
        if self.rest and not is_last and _STAYS_OPEN.fullmatch(lines):
            self._held = self._held or SpooledTemporaryFile(MAX_RECORD_BYTES)
            self._held.write(lines)
            return
        if self._held:
            is_field = (
                self._held.tell() <= MAX_RECORD_BYTES
                or _QUOTED_FIELD_END_RE.match(lines)
            )
            self._held.seek(0)
            if is_field:
                self.rest += self._held.read()
            else:
                yield self._complete(b"", is_last=True)
                while spooled_lines := self._held.readlines(MAX_RECORD_BYTES):
                    yield self._complete(b"".join(spooled_lines), is_last=False)
            self.close()
        yield self._complete(lines, is_last)

    def close(self) -> None:
        """Close the spool file, discarding any lines left in it."""
        if self._held:
            self._held.close()
            self._held = None

    def _complete(self, lines: bytes, is_last: bool) -> bytes:
        text, records, start = self.rest + lines, [], 0
        while True:
            end = _ALL_RECORDS.match(text, start).end() if b'"' in text else len(text)
            records.append(text[start:end])
            if end == len(text) or (not is_last and _OPEN_RECORD.fullmatch(text, end)):
                self.rest = text[end:]
                return b"".join(records)
            self.unclosed += 1
            start = text.find(b"\n", end) + 1 or len(text)


def split_header(records: bytes) -> tuple[bytes, bytes]:
    """Return the header and the remaining records, skipping leading empty lines."""
    records = records.lstrip(b"\r\n")
    end = _ONE_RECORD.match(records).end() if records else 0
    return records[:end], records[end:]


def chunk_file(text: bytes, chunk_bytes: int) -> Iterator[tuple[bytes | None, bytes]]:
    """Yield record-aligned chunks of about `chunk_bytes`, with the header for all but the first."""
    header, start, offset = None, 0, 0
    while offset < len(text):
        offset = _ALL_RECORDS.match(text, offset, offset + chunk_bytes).end()
        record = _ONE_RECORD.match(text, offset)
        offset = record.end() if record else text.find(b"\n", offset) + 1 or len(text)
        chunk = text[start:offset]
        next_header = (
            header
            or split_header(b"".join(RecordBuffer().feed(chunk, is_last=True)))[0]
        )
        if next_header or offset == len(text):
            yield header, chunk
            header, start = next_header, offset


def group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, Iterator[bytes]]]:
    """Yield each split's `(source_file, start)` key and its `line` values joined into chunks."""

    def iter_keyed_chunks(batch: pa.RecordBatch) -> Iterator[tuple[tuple, bytes]]:
        keys = batch["source_file"], batch["start"]
        run_ends = np.union1d(*(pc.run_end_encode(key).run_ends for key in keys))
        for start, end in pairwise([0, *run_ends]):
            lines = pa.ListArray.from_arrays(
                [start, end], batch["line"].cast(pa.binary())
            )
            text = pc.binary_join(lines, b"\n")[0].as_py() + b"\n"
            yield tuple(key[start].as_py() for key in keys), text

    for key, group in groupby(
        (item for batch in batches for item in iter_keyed_chunks(batch)), itemgetter(0)
    ):
        yield key, map(itemgetter(1), group)


def _summarise_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file_name, start), chunks in group_by_split(batches):
        unquoted_buffer = RecordBuffer()
        quoted_buffer = RecordBuffer(b'"')
        header = b""
        prefix_size = None
        split_size = 0
        is_stray = None
        is_malformed = False
        for chunk in chunks:
            split_size += len(chunk)
            if is_stray is None and not _STAYS_OPEN.fullmatch(chunk):
                is_stray = not _QUOTED_FIELD_END_RE.match(chunk)
            if (
                (prefix_size or is_malformed)
                and not quoted_buffer.rest
                and not unquoted_buffer.rest
            ):
                quoted_buffer = unquoted_buffer
            for records in unquoted_buffer.feed(chunk):
                if not start and not header:
                    header, _ = split_header(records)
            for records in (
                () if quoted_buffer is unquoted_buffer else quoted_buffer.feed(chunk)
            ):
                is_malformed = not prefix_size and bool(quoted_buffer.unclosed)
                if records and not prefix_size and not is_malformed:
                    prefix_size = _ONE_RECORD.match(records).end() - 1
        unquoted_buffer.close()
        quoted_buffer.close()
        partial_size = None if is_malformed else split_size
        ends_in_quotes = bool(unquoted_buffer.rest), bool(quoted_buffer.rest)
        row = (
            file_name,
            start,
            header,
            *ends_in_quotes,
            prefix_size or partial_size,
            bool(prefix_size),
            bool(is_stray),
        )
        yield pa.record_batch([[value] for value in row], _SPLIT_SUMMARY_SCHEMA)


def _find_continuation_splits(splits: Sequence[Row]) -> Iterator[tuple[Row, Row]]:
    """Pair each split of a file that starts mid-record with the split where that record started."""
    index, starts_in_quotes = 0, False
    while index < len(splits):
        owner, first, continuation_size = splits[index], index + 1, 0
        ends_in_quotes = (
            owner.open_if_inside if starts_in_quotes else owner.open_if_outside
        )
        index, starts_in_quotes = first, False
        for last in range(first, len(splits) if ends_in_quotes else first):
            if splits[last].head is None or (
                splits[last].is_stray and continuation_size > MAX_RECORD_BYTES
            ):
                break
            continuation_size += splits[last].head
            if splits[last].closes:
                yield from ((split, owner) for split in splits[first : last + 1])
                index, starts_in_quotes = last, True
                break


def _resolve_split_owners(outlines: pa.Table) -> pa.Table:
    """Return a file's first split, plus each continuation split with its `owner`'s start offset."""
    splits = [Row(**split) for split in outlines.sort_by("start").to_pylist()]
    continuations = [
        {**split.asDict(), "owner": owner.start}
        for split, owner in _find_continuation_splits(splits)
    ]
    return pa.Table.from_pylist(
        [splits[0].asDict(), *continuations], _RESOLVED_SPLIT_SCHEMA
    )


def _read_split_prefixes(
    lines_df: DataFrame, prefix_sizes: dict[tuple, int]
) -> DataFrame:
    """Read the given number of leading bytes from each split in `prefix_sizes`."""

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file_name, start), chunks in group_by_split(batches):
            if size := prefix_sizes.get((file_name, start)):
                prefix = bytearray()
                for chunk in chunks:
                    prefix += chunk[: size - len(prefix)]
                yield pa.record_batch(
                    {"name": [file_name], "start": [start], "head": [bytes(prefix)]}
                )

    filtered_df = lines_df.filter(
        col("start").isin(*{start for _, start in prefix_sizes})
    )
    return filtered_df.mapInArrow(
        extract_prefixes, "name STRING, start BIGINT, head BINARY"
    )


def plan_splits(lines_df: DataFrame) -> tuple[dict, dict, dict]:
    """Return the header per file, and the leading bytes to skip and text to append per split.

    Executors propagate the quote state through each file's split summaries. Only the headers and
    the tails of records that cross a split boundary are collected to the driver.
    """
    schema = (
        "source_file STRING, start BIGINT, header BINARY, open_if_outside BOOLEAN, "
        "open_if_inside BOOLEAN, head BIGINT, closes BOOLEAN, is_stray BOOLEAN"
    )
    summaries_by_file = lines_df.mapInArrow(_summarise_splits, schema).groupBy(
        "source_file"
    )
    headers = {}
    owners = {}
    skip_bytes = {}
    suffixes = {}
    for split in summaries_by_file.applyInArrow(
        _resolve_split_owners, f"{schema}, owner BIGINT"
    ).collect():
        if split.owner is None:
            headers[split.source_file] = bytes(split.header)
        else:
            owners[split[:2]], skip_bytes[split[:2]] = (
                split.source_file,
                split.owner,
            ), split.head
    for *key, prefix in (
        sorted(_read_split_prefixes(lines_df, skip_bytes).collect())
        if skip_bytes
        else ()
    ):
        owner = owners[tuple(key)]
        suffixes[owner] = suffixes.get(owner, b"") + prefix
    return headers, skip_bytes, suffixes
