"""Compile a regular expression into a query for the trigrams any matching text must contain.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A query may produce false
positives but never false negatives: unsupported constructs are treated as matching anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from re import _parser as regex

_MAX_CHAR_CLASS_SIZE = 8
_MAX_STRINGS = 64
_REPEAT_OPCODES = (regex.MAX_REPEAT, regex.MIN_REPEAT, regex.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPCODES = (regex.AT, regex.ASSERT, regex.ASSERT_NOT)


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean `AND` or `OR` over lowercase trigrams and nested queries."""

    operator: str
    terms: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        trigram_sets = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*trigram_sets)

    def sql(self, trigram_to_sql: Callable[[str], str]) -> str:
        """Render the query as a SQL predicate, using `trigram_to_sql` for each trigram's predicate."""
        predicates = (
            trigram_to_sql(term) if isinstance(term, str) else term.sql(trigram_to_sql)
            for term in self.terms
        )
        return "(" + (f" {self.operator} ".join(predicates) or "true") + ")"


MATCH_ALL = TrigramQuery("AND", ())


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        "AND", tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(terms))
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery("OR", terms)


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    minimal_strings = (
        text for text in sorted(strings) if not any(s in text for s in strings - {text})
    )
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2))
        for text in minimal_strings
    )


def _bounded_union(string_sets: list[set[str] | None], limit: int) -> set[str] | None:
    strings = None if None in string_sets else set().union(*string_sets)
    return strings if strings and len(strings) <= limit else None


def _cross_concat(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for item in items:
        strings = _cross_concat(strings, _expand_element(*item))
    return strings


def _expand_element(opcode, value) -> set[str] | None:
    """Return all strings an element can match, lowercased, or None if not a small ASCII set."""
    if opcode is regex.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is regex.RANGE and value[1] < 128:
        return {chr(code).lower() for code in range(value[0], value[1] + 1)}
    if opcode is regex.IN:
        return _bounded_union(
            [_expand_element(*member) for member in value], _MAX_CHAR_CLASS_SIZE
        )
    if opcode is regex.BRANCH:
        return _bounded_union(
            [_expand_sequence(branch) for branch in value[1]], _MAX_STRINGS
        )
    if opcode is regex.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_CHAR_CLASS_SIZE:
        counts = range(value[0], value[1] + 1)
        return _bounded_union(
            [_expand_sequence(list(value[2]) * count) for count in counts], _MAX_STRINGS
        )
    return {""} if opcode in _ZERO_WIDTH_OPCODES else None


def _query_for_element(opcode, value) -> TrigramQuery:
    if opcode is regex.BRANCH:
        return _any_of(map(_query_for_sequence, value[1]))
    if opcode is regex.SUBPATTERN:
        return _query_for_sequence(value[-1])
    if opcode in _REPEAT_OPCODES:
        return _query_for_sequence(list(value[2]) * min(value[0], 3))
    return MATCH_ALL


def _query_for_sequence(items: Iterable[tuple]) -> TrigramQuery:
    clauses, literals = [], {""}
    for item in items:
        strings = _expand_element(*item)
        if extended := _cross_concat(literals, strings):
            literals = extended
        else:
            clauses += [
                _query_for_strings(literals),
                MATCH_ALL if strings else _query_for_element(*item),
            ]
            literals = strings or {""}
    return _all_of([*clauses, _query_for_strings(literals)])


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the query that any text matching `pattern` satisfies once lowercased.

    Return `MATCH_ALL` if the pattern has no required trigrams.
    """
    return _query_for_sequence(regex.parse(pattern))
