"""Word shingle sets, and signatures that any two similar sets are guaranteed to share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fundtide.llm.texts import (
    TextBuffer,
    combine_hashes,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    hash_ngrams,
)


@dataclass(frozen=True)
class Signatures:
    """Bucket hashes for a batch of hash-partitioned shingle sets.

    Partitioning i belongs to set `owner[i]`, and its buckets start at `offsets[i]`. Two similar
    sets differ in fewer than `needed[i]` buckets of a partitioning they have in common.
    """

    keys: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    owner: np.ndarray
    needed: np.ndarray

    def rarest_shared(self, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the owner and key of non-unique buckets among each partitioning's `needed` rarest.

        This is prefix filtering: all sets rank buckets in the same order, so two similar sets both
        select their first common bucket. Boilerplate buckets rank last and are rarely selected.
        """
        partitioning_ids = np.repeat(np.arange(len(self.owner)), np.diff(self.offsets))
        remaining = self.needed - np.bincount(
            partitioning_ids[frequency == 1], minlength=len(self.owner)
        )
        shared = np.flatnonzero((frequency > 1) & (remaining[partitioning_ids] > 0))
        sort_keys = (
            self.keys[shared],
            -self.sizes[shared],
            frequency[shared],
            partitioning_ids[shared],
        )
        shared = shared[np.lexsort(sort_keys)]
        selected = shared[
            concat_ranges(0, np.bincount(partitioning_ids[shared]))
            < remaining[partitioning_ids[shared]]
        ]
        return self.owner[partitioning_ids[selected]], self.keys[selected]


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts match if the Jaccard similarity of their `words`-word shingles is at least `percent`%."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and a percentage from 50 to 100: {self}"
            )

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array, plus the set offsets.

        A text shorter than the shingle size yields one shingle; a text with no words yields none.
        """
        texts = TextBuffer(column, lower=True)
        words = texts.words()
        hashes = texts.hashes(words)
        ngram_starts, keys = hash_ngrams(words, hashes, self.words)
        shingle_sets = np.split(
            keys, np.searchsorted(ngram_starts, words.offsets[1:-1])
        )
        for text_idx in np.flatnonzero(
            (words.counts > 0) & (words.counts < self.words)
        ):
            shingle_sets[text_idx] = combine_hashes(
                hashes[words.offsets[text_idx] : words.offsets[text_idx + 1], None]
            )
        set_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        keys = np.concatenate([np.sort(shingles) for shingles in shingle_sets])
        is_first = (np.diff(set_ids, prepend=-1) > 0) | (keys != np.roll(keys, 1))
        return keys[is_first], sizes_to_offsets(
            np.bincount(set_ids[is_first], minlength=len(shingle_sets))
        )

    def _max_difference(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between each set and a matching set."""
        return set_sizes * (100 - self.percent) // self.percent

    def _level(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return log2 of the bucket count, which is at least 1.5 times the required minimum."""
        return np.ceil(np.log2(1.5 * (self._max_difference(set_sizes) + 1))).astype(
            np.int64
        )

    def signatures(self, shingles: np.ndarray, set_offsets: np.ndarray) -> Signatures:
        """Hash-partition each non-empty set into more buckets than a matching set can differ in.

        By the pigeonhole principle, two matching sets then have an identical bucket (Arasu, Ganti
        and Kaushik, 2006). They are compared using the smaller set's bucket count, so each set is
        partitioned once per bucket count, from that of its smallest possible match up to its own.
        """
        set_sizes = np.diff(set_offsets)
        min_level = self._level(-(-set_sizes * self.percent // 100))
        num_levels = (self._level(set_sizes) - min_level + 1) * (set_sizes > 0)
        set_ids = np.repeat(np.arange(len(set_sizes)), num_levels)
        num_buckets = 1 << concat_ranges(min_level, num_levels)
        offsets = sizes_to_offsets(num_buckets)

        members = shingles[concat_ranges(set_offsets[set_ids], set_sizes[set_ids])]
        partitioning_ids = np.repeat(np.arange(len(set_ids)), set_sizes[set_ids])
        bucket_ids = offsets[partitioning_ids] + (
            members.view(np.int64) & (num_buckets[partitioning_ids] - 1)
        )
        keys = concat_ranges(num_buckets, num_buckets).astype(np.uint64)
        np.add.at(keys, bucket_ids, members)
        prefix_lengths = np.minimum(
            self._max_difference(set_sizes[set_ids]) + 1, 2 * num_buckets // 3
        )
        return Signatures(
            splitmix64(keys),
            np.bincount(bucket_ids, minlength=len(keys)),
            offsets,
            set_ids,
            prefix_lengths,
        )
