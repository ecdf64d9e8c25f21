"""Derive the trigrams that a text must contain to match a regular expression.

The derivation follows Cox, "Regular expression matching with a trigram index" (2012). It is
conservative: unsupported syntax adds no constraints, so there are no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _constants as tokens
from re import _parser as regex_syntax
from typing import TypeVar

MAX_ALTERNATIVES = 32

# Java and Python interpret nested classes, class intersections and some escapes differently.
_INCOMPATIBLE_SYNTAX = re.compile(
    r"\[(?:\\.|[^\]\\])*(?:\[|&&)|\\[v0-9]|\(\?[a-zA-Z-]*[ux]"
)
_REPEAT_OPCODES = (tokens.MAX_REPEAT, tokens.MIN_REPEAT, tokens.POSSESSIVE_REPEAT)

Value = TypeVar("Value")


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query. Each term is a lowercase trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def __bool__(self) -> bool:
        """Return whether the query has any constraints."""
        return bool(self.terms)

    def evaluate(
        self,
        get_postings: Callable[[str], Value],
        intersect: Callable[[Value, Value], Value],
        union: Callable[[Value, Value], Value],
    ) -> Value:
        """Combine the trigrams' posting lists by intersection and union."""
        values = (
            (
                get_postings(term)
                if isinstance(term, str)
                else term.evaluate(get_postings, intersect, union)
            )
            for term in self.terms
        )
        return reduce(intersect if self.needs_all else union, values)

    def trigrams(self) -> set[str]:
        return (
            self.evaluate(lambda trigram: {trigram}, set.union, set.union)
            if self
            else set()
        )


_MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that the lowercased text satisfies whenever the Java pattern matches."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return _MATCH_ALL
    try:
        return _query_for_sequence(regex_syntax.parse(pattern))
    except re.error:
        return _MATCH_ALL


def _all_of(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(True, tuple(dict.fromkeys(term for term in terms if term)))


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = tuple(dict.fromkeys(queries))
    return TrigramQuery(False, terms) if all(terms) else _MATCH_ALL


def _query_for_strings(strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2))
        for string in sorted(strings)
    )


def _query_for_sequence(sequence: Iterable[tuple]) -> TrigramQuery:
    """Expand runs of items into at most ``MAX_ALTERNATIVES`` strings and require one per run."""
    clauses, run = [], {""}
    for item in sequence:
        expansions = _spellings(item)
        extended_run = _product(run, expansions)
        if extended_run is None:
            clauses += [
                _query_for_strings(run),
                _MATCH_ALL if expansions else _query_for_item(item),
            ]
        run = extended_run or expansions or {""}
    return _all_of([*clauses, _query_for_strings(run)])


def _query_for_item(item: tuple) -> TrigramQuery:
    opcode, argument = item
    if opcode is tokens.BRANCH:
        return _any_of(map(_query_for_sequence, argument[1]))
    if opcode is tokens.SUBPATTERN or (opcode in _REPEAT_OPCODES and argument[0] > 0):
        return _query_for_sequence(argument[-1])
    return _MATCH_ALL


def _spellings(item: tuple) -> set[str] | None:
    """Return all strings an item can match, lowercased, or None if not a small ASCII set."""
    opcode, argument = item
    if opcode is tokens.LITERAL:
        return {chr(argument).lower()} if argument < 128 else None
    if opcode is tokens.RANGE and argument[1] < 128:
        return _union(
            {chr(code).lower()} for code in range(argument[0], argument[1] + 1)
        )
    if opcode is tokens.IN:
        return _union(map(_spellings, argument))
    if opcode is tokens.BRANCH:
        return _union(map(_expand_sequence, argument[1]))
    if opcode is tokens.SUBPATTERN:
        return _expand_sequence(argument[-1])
    if opcode in _REPEAT_OPCODES and argument[1] <= MAX_ALTERNATIVES:
        min_repeats, max_repeats, body = argument
        return _union(
            _expand_sequence([*body] * count)
            for count in range(min_repeats, max_repeats + 1)
        )
    return {""} if opcode in (tokens.AT, tokens.ASSERT, tokens.ASSERT_NOT) else None


def _expand_sequence(sequence: Iterable[tuple]) -> set[str] | None:
    return reduce(_product, map(_spellings, sequence), {""})


def _product(heads: set[str] | None, tails: set[str] | None) -> set[str] | None:
    if heads is None or tails is None or len(heads) * len(tails) > MAX_ALTERNATIVES:
        return None
    return {head + tail for head in heads for tail in tails}


def _union(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    sets = list(alternatives)
    if None in sets or len(strings := set().union(*sets)) > MAX_ALTERNATIVES:
        return None
    return strings
