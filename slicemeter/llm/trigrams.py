"""A trigram inverted index, and translation of regular expressions to Boolean trigram queries.

Every text that matches a regex also satisfies its query, so the query is a prefilter for the
expensive regex match. Trigrams are three UTF-8 bytes with A-Z lowercased, so one index supports
both case-sensitive and case-insensitive patterns. Patterns are parsed with ``re.ASCII``.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from re import _constants as syntax
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slicemeter.llm.texts import utf8_bytes

# A regex fragment is expanded to its exact set of matching strings only up to this size.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class AllOf:
    """An AND query: matches texts that satisfy every term, or all texts if there are no terms."""

    terms: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    """An OR query: matches texts that satisfy at least one term."""

    terms: frozenset["Query"]


Query = bytes | AllOf | AnyOf

FULL_SCAN = AllOf(frozenset())

# An analyzed regex fragment: the exact set of strings it can match, or a query as a fallback.
_Fragment = frozenset[bytes] | Query
_EMPTY = frozenset({b""})


def trigram_query(pattern: str) -> Query:
    """Build a query that all matching texts satisfy, or ``FULL_SCAN`` if no trigram is required."""
    return _as_query(_analyze_sequence(_parser.parse(pattern, re.ASCII)))


def trigrams_in(query: Query) -> set[bytes]:
    """Return the trigrams referenced by a query."""
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(trigrams_in, query.terms))
    )


class TrigramIndex:
    """Maps each of the given ``trigrams`` to a sorted posting list of text indices."""

    def __init__(self, texts: pa.Array, trigrams: Iterable[bytes]) -> None:
        data, offsets = utf8_bytes(pc.ascii_lower(texts))
        target_codes = np.array(
            [int.from_bytes(trigram) for trigram in trigrams], np.int64
        )
        is_target_prefix = np.zeros(1 << 16, bool)
        is_target_prefix[target_codes >> 8] = True

        bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
        positions = np.flatnonzero(is_target_prefix[bigrams])
        codes = bigrams[positions].astype(np.int64) << 8 | data[positions + 2]
        text_indices = offsets.searchsorted(positions, "right") - 1
        is_match = np.isin(codes, target_codes) & (
            positions + 3 <= offsets[text_indices + 1]
        )
        self._entries = np.unique(codes[is_match] << 32 | text_indices[is_match])
        self._text_count = len(texts)

    def postings(self, trigram: bytes) -> np.ndarray:
        """Return the indices of the texts that contain an indexed trigram."""
        base_key = int.from_bytes(trigram) << 32
        start, end = self._entries.searchsorted([base_key, base_key + (1 << 32)])
        return self._entries[start:end] - base_key

    def candidates(self, query: Query) -> np.ndarray:
        """Return indices of texts satisfying a query, intersecting shortest posting lists first."""
        if isinstance(query, bytes):
            return self.postings(query)
        if query == FULL_SCAN:
            return np.arange(self._text_count)
        posting_lists = sorted(map(self.candidates, query.terms), key=len)
        if isinstance(query, AnyOf):
            return reduce(np.union1d, posting_lists)
        return reduce(partial(np.intersect1d, assume_unique=True), posting_lists)


def _all_of(queries: Iterable[Query]) -> Query:
    terms = set()
    for query in queries:
        terms |= query.terms if isinstance(query, AllOf) else {query}
    return terms.pop() if len(terms) == 1 else AllOf(frozenset(terms))


def _any_of(queries: Iterable[Query]) -> Query:
    terms = set(queries)
    if FULL_SCAN in terms:
        return FULL_SCAN
    return terms.pop() if len(terms) == 1 else AnyOf(frozenset(terms))


def _as_query(piece: _Fragment) -> Query:
    if not isinstance(piece, frozenset):
        return piece
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in piece
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _Fragment:
    """Analyze nodes in order, concatenating adjacent exact sets since trigrams can span them."""
    required, exact = [], _EMPTY
    for piece in (piece for node in nodes for piece in _analyze_node(*node)):
        if not isinstance(piece, frozenset):
            required += [exact, piece]
            exact = _EMPTY
            continue
        if len(exact) * len(piece) > _MAX_EXACT_STRINGS:
            required.append(exact)
            suffixes = frozenset(text[-2:] for text in exact)
            exact = (
                suffixes if len(suffixes) * len(piece) <= _MAX_EXACT_STRINGS else _EMPTY
            )
        exact = frozenset(prefix + suffix for prefix in exact for suffix in piece)
    return _all_of(map(_as_query, [*required, exact])) if required else exact


def _analyze_node(opcode: object, value: object) -> Iterator[_Fragment]:
    """Yield the fragments for one node of Python's regex parse tree, in match order."""
    match opcode, value:
        case syntax.LITERAL, code_point:
            yield _encode_code_points([code_point])
        case syntax.IN, members:
            yield _analyze_character_set(members)
        case syntax.SUBPATTERN, (_, added_flags, _, nodes) if (
            not added_flags & re.UNICODE
        ):
            yield from (piece for node in nodes for piece in _analyze_node(*node))
        case syntax.ATOMIC_GROUP, nodes:
            yield _analyze_sequence(nodes)
        case syntax.BRANCH, (_, branches):
            yield _merge_alternatives([_analyze_sequence(nodes) for nodes in branches])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            max_count,
            nodes,
        ):
            yield from _expand_repeat(_analyze_sequence(nodes), min_count, max_count)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            yield _EMPTY
        case _:
            yield FULL_SCAN


def _encode_code_points(code_points: Iterable[int]) -> frozenset[bytes]:
    return frozenset(
        chr(code).encode(errors="surrogatepass").lower() for code in code_points
    )


def _analyze_character_set(members: list[tuple]) -> _Fragment:
    code_points = []
    for opcode, value in members:
        if opcode is syntax.LITERAL:
            code_points.append(value)
        elif opcode is syntax.RANGE and value[1] - value[0] < _MAX_EXACT_STRINGS:
            code_points.extend(range(value[0], value[1] + 1))
        else:
            return FULL_SCAN
    return _merge_alternatives([_encode_code_points(code_points)])


def _merge_alternatives(pieces: list[_Fragment]) -> _Fragment:
    if all(isinstance(piece, frozenset) for piece in pieces):
        exact = frozenset().union(*pieces)
        if len(exact) <= _MAX_EXACT_STRINGS:
            return exact
    return _any_of(map(_as_query, pieces))


def _expand_repeat(piece: _Fragment, min_count: int, max_count: int) -> list[_Fragment]:
    """Unroll a repetition; three copies at each end are enough to cover all required trigrams."""
    if (min_count, max_count) == (0, 1):
        return [_merge_alternatives([piece, _EMPTY])]
    required = [piece] * min(min_count, 3)
    return required if max_count == len(required) else [*required, FULL_SCAN, *required]
