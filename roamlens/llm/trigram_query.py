"""Convert a regular expression to a Boolean query over the trigrams every match must contain.

Based on Cox (2012), "Regular expression matching with a trigram index". Python's own regex parser
supplies the syntax tree. A query may produce false positives, but never false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from re import _parser as syntax
from typing import NamedTuple

# The index normalises UTF-8 bytes to 7 bits: A-Z is lowercased and non-ASCII bytes map to 0x7F.
CASE_FOLD_TABLE = bytes(min(byte, 0x7F) for byte in range(256)).lower()

MAX_CLASS_MEMBERS = 8
MAX_EXPANSIONS = 32


class BooleanQuery(NamedTuple):
    """An AND of subqueries if `needs_all` is true, otherwise an OR."""

    needs_all: bool
    parts: tuple[Query, ...]


# A trigram, an AND/OR of subqueries, or None to match every text.
Query = bytes | BooleanQuery | None


def regex_to_query(pattern: str) -> Query:
    """Build the trigram query for a pattern compiled with `re.ASCII`."""
    return _sequence_to_query(syntax.parse(pattern, re.ASCII))


def trigrams_in(query: Query) -> set[bytes]:
    if isinstance(query, BooleanQuery):
        return set().union(*map(trigrams_in, query.parts))
    return {query} - {None}


def _combine_queries(needs_all: bool, parts: Iterable[Query]) -> Query:
    clauses = tuple(part for part in dict.fromkeys(parts) if part or not needs_all)
    if not clauses or None in clauses:
        return None
    return clauses[0] if len(clauses) == 1 else BooleanQuery(needs_all, clauses)


def _literals_to_query(literals: set[bytes]) -> Query:
    """Build a query for texts that contain any of the literals."""
    trigram_lists = (
        [text[i : i + 3] for i in range(len(text) - 2)] for text in sorted(literals)
    )
    return _combine_queries(
        False, (_combine_queries(True, trigrams) for trigrams in trigram_lists)
    )


def _sequence_to_query(sequence: Sequence[tuple]) -> Query:
    """Expand runs of nodes into at most `MAX_EXPANSIONS` literals each and AND their queries."""
    clauses, literals = [], {b""}
    for node in _flatten_groups(sequence):
        expansions = _expand_node(*node)
        if extended := _concat_expansions([literals, expansions]):
            literals = extended
        else:
            clauses += [
                _literals_to_query(literals),
                None if expansions else _node_to_query(*node),
            ]
            literals = expansions or {b""}
    return _combine_queries(True, [*clauses, _literals_to_query(literals)])


def _node_to_query(opcode, argument) -> Query:
    if opcode is syntax.BRANCH:
        return _combine_queries(False, map(_sequence_to_query, argument[1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, _, subpattern = argument
        return _sequence_to_query(list(subpattern) * min(min_repeats, 3))
    return None


def _flatten_groups(sequence: Sequence[tuple]) -> Iterator[tuple]:
    """Yield nodes with groups inlined. Groups that use Unicode case folding rules stay opaque."""
    for opcode, argument in sequence:
        if opcode is syntax.SUBPATTERN and not argument[1] & re.UNICODE:
            yield from _flatten_groups(argument[3])
        else:
            yield opcode, argument


def _expand_node(opcode, argument) -> set[bytes] | None:
    """Return all case-folded strings a node can match, or None if too many or unsupported."""
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {b""}
    if opcode is syntax.LITERAL:
        return {chr(argument).encode(errors="surrogatepass").translate(CASE_FOLD_TABLE)}
    if opcode is syntax.RANGE and argument[1] - argument[0] < MAX_CLASS_MEMBERS:
        code_points = range(argument[0], argument[1] + 1)
        return _union_expansions(
            [_expand_node(syntax.LITERAL, code) for code in code_points],
            MAX_CLASS_MEMBERS,
        )
    if opcode is syntax.IN:
        return _union_expansions(
            [_expand_node(*member) for member in argument], MAX_CLASS_MEMBERS
        )
    if opcode is syntax.BRANCH:
        branches = (
            [_expand_node(*node) for node in _flatten_groups(alt)]
            for alt in argument[1]
        )
        return _union_expansions(
            [_concat_expansions(branch) for branch in branches], MAX_EXPANSIONS
        )
    return None


def _union_expansions(
    alternatives: list[set[bytes] | None], limit: int
) -> set[bytes] | None:
    if None in alternatives or len(union := set().union(*alternatives)) > limit:
        return None
    return union


def _concat_expansions(parts: list[set[bytes] | None]) -> set[bytes] | None:
    strings = {b""}
    for part in parts:
        if part is None or len(strings) * len(part) > MAX_EXPANSIONS:
            return None
        strings = {prefix + suffix for prefix in strings for suffix in part}
    return strings
