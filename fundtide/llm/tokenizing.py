"""Encode texts as token IDs inside a Spark task."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fundtide.llm.texts import UPPERCASE, WHITESPACE, TextBuffer

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 256
_SEPARATOR = "~"
_LOWERCASE_LETTERS = list(UPPERCASE.lower())
# Non-ASCII lowercase Latin-1 letters. In UTF-8, each is two bytes and all share the same lead byte.
_ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ".encode()
_PLAIN_LETTERS = (UPPERCASE.lower() + _ACCENTED).decode()


def _lowercase_initials(texts: TextBuffer) -> np.ndarray:
    """Return the bytes of `texts`, lowercasing each A-Z preceded by whitespace and followed by a-z."""
    data = texts.data.copy()
    uppercase_positions = np.flatnonzero(texts.mask(UPPERCASE))
    initials = uppercase_positions[
        np.isin(data[uppercase_positions - 1], list(WHITESPACE))
    ]
    data[initials[np.isin(data[initials + 1], _LOWERCASE_LETTERS)]] += ord("a") - ord(
        "A"
    )
    return data


def _canonicalize_words(column: pa.Array, ignores_case: bool) -> pa.LargeStringArray:
    """Normalize words to one form regardless of sentence position, without changing their tokens.

    A space is inserted between a lowercase Latin letter and a following comma or period.
    """
    texts = TextBuffer(column)
    data = _lowercase_initials(texts) if ignores_case else texts.data
    punct_positions = np.flatnonzero(texts.mask(b",."))
    follows_accented = (data[punct_positions - 2] == _ACCENTED[0]) & np.isin(
        data[punct_positions - 1], list(_ACCENTED[1::2])
    )
    punct_positions = punct_positions[
        follows_accented | np.isin(data[punct_positions - 1], _LOWERCASE_LETTERS)
    ]
    offsets = texts.bounds + np.searchsorted(punct_positions, texts.bounds)
    spaced_data = np.insert(data, punct_positions, ord(" "))
    return pa.LargeStringArray.from_buffers(
        len(column), pa.py_buffer(offsets), pa.py_buffer(spaced_data)
    )


def _split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the words of all texts as a flat dictionary-encoded array, plus per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    return word_lists.values.dictionary_encode(), word_lists.offsets.to_numpy()


def _normalize(tokenizer: Tokenizer, text: str) -> str:
    return (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )


def _get_accent_mapping(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map accented letters to the normalized form that the tokenizer model receives.

    Return None unless lowercase Latin words reach the model unsplit and without added markers.
    """
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if tokenizer.pre_tokenizer is None or any(map(str.isalpha, added_tokens)):
        return None

    def pre_tokenize(text: str) -> list[str]:
        pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(
            _normalize(tokenizer, text)
        )
        return [token for token, _ in pre_tokens]

    mapping = {
        ord(letter): "".join(pre_tokenize(letter)) for letter in _ACCENTED.decode()
    }
    return (
        mapping
        if pre_tokenize(_PLAIN_LETTERS) == [_PLAIN_LETTERS.translate(mapping)]
        else None
    )


class Encoder:
    """Encodes texts with the tokenizer defined by `tokenizer_json`, without adding special tokens.

    `by_word` encodes each distinct word once and caches the result, which produces the same IDs
    several times faster. It is only valid for tokenizers that discard whitespace and use no context
    across whitespace or between a letter and a following comma or period.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        uppercase = UPPERCASE.decode()
        self._ignores_case = _normalize(self._tokenizer, uppercase) == uppercase.lower()
        self._spelling = _get_accent_mapping(self._tokenizer)
        self._divider = self._ids(_SEPARATOR)
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: list[str]) -> pa.LargeListArray:
        return pa.array(
            [np.array(self._ids(text), np.uint32) for text in texts], _TOKEN_IDS_TYPE
        )

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Encode separator-joined words in one call, or individually if any contains the separator."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join([*words, ""])), np.uint32)
        is_separator = ids == (self._divider[0] if len(self._divider) == 1 else -1)
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return self._encode_each(words)
        offsets = np.concatenate([[0], ends - np.arange(len(ends))])
        return pa.LargeListArray.from_arrays(offsets, ids[~is_separator])

    def _encode_plain(self, words: list[str]) -> pa.LargeListArray:
        """Encode lowercase Latin words directly with the model; they need no other pipeline stage."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            normalized = word if word.isascii() else word.translate(self._spelling)
            ids += [token.id for token in tokenize(normalized)]
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.array(offsets), np.array(ids, np.uint32)
        )

    def _learn(
        self, words: pa.Array, encode_fn: Callable[[list[str]], pa.Array]
    ) -> np.ndarray:
        """Encode and cache new `words`, and return their indices in the cache."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        encoded = (
            encode_fn(words.slice(start, _WORDS_PER_CALL).to_pylist())
            for start in batch_starts
        )
        self._word_ids = pa.concat_arrays([self._word_ids, *encoded])
        self._words = pa.concat_arrays([self._words, words])
        return np.arange(len(self._words) - len(words), len(self._words))

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token IDs of distinct `words`, encoding and caching any cache misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        if self._spelling:
            is_plain = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
            is_plain_miss = (cache_indices < 0) & is_plain.to_numpy(
                zero_copy_only=False
            )
            cache_indices[is_plain_miss] = self._learn(
                words.filter(is_plain_miss), self._encode_plain
            )
        cache_indices[cache_indices < 0] = self._learn(
            words.filter(cache_indices < 0), self._encode_words
        )
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs of all texts as a flat array, plus `len(texts) + 1` offsets into it."""
        if not self._by_word:
            encoded = self._encode_each(texts.to_pylist())
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words, word_offsets = _split_words(
            _canonicalize_words(texts, self._ignores_case)
        )
        encoded = self._look_up(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]
