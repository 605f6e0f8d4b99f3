"""Vectorised access to the words and lines of a batch of texts, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
UPPERCASE = bytes(range(ord("A"), ord("Z") + 1))
DIGITS = b"0123456789"
SYMBOLS = b"#*$%&|<>"
NON_ASCII = bytes(range(0x80, 0x100))
LETTERS = UPPERCASE + UPPERCASE.lower() + NON_ASCII
# In UTF-8, every byte but these starts a code point.
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

SLICE_BYTES = 1 << 19

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers one-to-one into 64 bits, by the SplitMix64 generator's output step."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash for each row of several columns of hashes. Their order matters."""
    first, *rest = columns
    combined = first.astype(np.uint64)
    for column in rest:
        combined *= _GOLDEN_GAMMA
        combined += column.astype(np.uint64, copy=False)
    return splitmix64(combined)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of a run of segments starts, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The positions `start, ..., start + size - 1` of all segments, one segment after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the whole numbers or flags in each segment. Empty segments give 0."""
    running = np.cumsum(values)
    return np.diff(np.concatenate([np.zeros(1, running.dtype), running])[offsets])


def release_memory() -> None:
    """Give freed memory back to the system. Workers are reused, and would keep their peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into non-empty slices of about `size` bytes of `text`."""
    for batch in batches:
        starts = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy() + 1)[:-1]
        cuts = np.flatnonzero(np.diff(starts // size, prepend=-1))
        for first, end in pairwise([*cuts, len(batch)]):
            yield batch.slice(first, end - first)
    release_memory()


class Spans:
    """Byte ranges in a `Texts` buffer. Text i owns those from `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, start: np.ndarray, end: np.ndarray, bounds: np.ndarray):
        self.start, self.end = start, end
        self.offsets = np.searchsorted(start, bounds)
        self.counts = np.diff(self.offsets)
        self.owner = np.repeat(np.arange(len(self.counts)), self.counts)


class TextBuffer:
    """Texts as one UTF-8 buffer, where text i starts at `bounds[i]`. A line feed ends each."""

    def __init__(self, column: pa.Array, lower: bool = False):
        """With `lower`, the letters A to Z are put in lower case."""
        raw = b"\n".join([*column.cast(pa.large_binary()).to_pylist(), b""])
        self.raw = raw.lower() if lower else raw
        self.data = np.frombuffer(self.raw, np.uint8)
        self.bounds = sizes_to_offsets(pc.binary_length(column).to_numpy() + 1)

    def mask(self, members: bytes) -> np.ndarray:
        """Whether each byte is one of `members`."""
        table = np.zeros(256, bool)
        table[list(members)] = True
        return np.frombuffer(self.raw.translate(table.tobytes()), bool)

    def count(self, members: bytes, starts: np.ndarray | None = None) -> np.ndarray:
        """The number of `members` in each text, or from each of `starts` up to the next."""
        starts = self.bounds[:-1] if starts is None else starts
        return np.add.reduceat(self.mask(members), starts, dtype=np.int64)

    def words(self, separators: bytes = WHITESPACE) -> Spans:
        """The longest runs without `separators`, which must include the line feed."""
        edges = np.flatnonzero(np.diff(self.mask(separators), prepend=True))
        return Spans(edges[::2].copy(), edges[1::2].copy(), self.bounds)

    def lines(self) -> Spans:
        """The lines without their line feeds. Even an empty text has one."""
        end = np.flatnonzero(self.data == ord("\n"))
        return Spans(np.concatenate([[0], end[:-1] + 1]), end, self.bounds)

    def hashes(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of all the bytes of each span, which are read eight at a time."""
        loads = np.ndarray(len(self.raw), "<u8", self.raw + bytes(8), strides=1)
        chunks = (spans.end - spans.start) // 8 + 1
        place = np.repeat(spans.start, chunks) + 8 * concat_ranges(0, chunks)
        left = np.repeat(spans.end, chunks) - place
        values = loads[place] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return segment_sums(combine_hashes([left, values]), sizes_to_offsets(chunks))


def hash_ngrams(
    words: Spans, hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """The first word and the hash of every run of `size` words that lies within one text."""
    count = max(0, len(hashes) - size + 1)
    first = np.flatnonzero(words.owner[:count] == words.owner[size - 1 :])
    return (
        first,
        combine_hashes(hashes[shift : shift + count] for shift in range(size))[first],
    )


def flag_repeated_words(words: Spans, hashes: np.ndarray, size: int) -> np.ndarray:
    """Whether each word lies in a run of `size` words that its text has more than once."""
    first, keys = hash_ngrams(words, hashes, size)
    keys += words.owner[first].astype(np.uint64)
    ordered = np.sort(keys)
    twice = pa.array(ordered[1:][ordered[1:] == ordered[:-1]])
    first = first[pc.is_in(pa.array(keys), twice).to_numpy(zero_copy_only=False)]
    covered = np.zeros(len(hashes), bool)
    for shift in range(size):
        covered[first + shift] = True
    return covered


def flag_repeated_lines(texts: TextBuffer, lines: Spans) -> np.ndarray:
    """Whether each line equals an earlier line of its text."""
    _, firsts = np.unique(
        combine_hashes([texts.hashes(lines), lines.owner]), return_index=True
    )
    repeated = np.ones(len(lines.start), bool)
    repeated[firsts] = False
    return repeated
