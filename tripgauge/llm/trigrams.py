"""An inverted trigram index for pruning documents that cannot match a regular expression.

Every match of ``secret|token`` contains ``(sec AND ecr AND cre AND ret) OR (tok AND oke AND ken)``.
Such a query is derived from the regex parse tree, following Cox (2012). Postings are bitmaps over
blocks of 64 documents, so a query is evaluated block by block with bitwise operations, and even
the most frequent trigram is distributed across all tasks.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as syntax
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import IntegralType

_MAX_CLASS_SIZE = 6
_MAX_STRINGS = 32
_CHUNK_BYTES = 512
# Octal escapes, and the Unicode case flag, under which Java matches a long s (U+017F) to "s".
_INCOMPATIBLE_SYNTAX = re.compile(r"\\\d{3}|\(\?[a-z]*u")


class TrigramQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR of parts, each a lowercase trigram or a subquery."""

    needs_all: bool
    parts: tuple[TrigramQuery | str, ...]

    def trigrams(self) -> set[str]:
        trigram_sets = [
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        ]
        return set().union(*trigram_sets)


MATCH_ALL = TrigramQuery(True, ())

# A subexpression is described by the small set of exact strings it can match, or else by a query.
_MatchInfo = frozenset[str] | TrigramQuery
_EMPTY_MATCH = frozenset([""])


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build the trigram query that a lowercased text must satisfy to match ``pattern``.

    Return ``MATCH_ALL`` if no trigram is required, or if the pattern uses syntax that is
    Java-specific or that Python parses differently.
    """
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        with warnings.catch_warnings(action="error"):
            return _to_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, FutureWarning):
        return MATCH_ALL


def document_slot(docs: DataFrame) -> tuple[Column, Column]:
    """Return a document's posting block and its bit mask within that block.

    Rows with duplicate or null ids share a slot, which can only add false-positive candidates.
    """
    is_integral = isinstance(docs.schema["doc_id"].dataType, IntegralType)
    numeric_id = (
        coalesce("doc_id", lit(0)).cast("long") if is_integral else xxhash64("doc_id")
    )
    bit_index = numeric_id.bitwiseAND(63).cast("int")
    return shiftright(numeric_id, 6), call_function(
        "shiftleft", lit(1).cast("long"), bit_index
    )


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build postings (``trigram``, ``block``, ``bits``) for all byte trigrams of the lowercased texts.

    Materialize the index to search a corpus repeatedly. If it is left lazy, only the postings that
    a query needs are computed.
    """
    block, bit = document_slot(docs)

    def split_into_chunks(text: Column) -> Column:
        starts = sequence(lit(1), greatest(length(text), lit(1)), lit(_CHUNK_BYTES))
        return transform(starts, lambda start: substring(text, start, _CHUNK_BYTES + 2))

    # Overlapping chunks keep rows small when extracting trigrams from a very long text.
    # Wrapping the text in a single-element array lowercases it once rather than once per chunk.
    chunks = transform(array(lower("text").cast("binary")), split_into_chunks)[0]
    starts = sequence(lit(1), greatest(length("piece") - 2, lit(1)))
    return (
        docs.select(block.alias("block"), bit.alias("bit"), "text")
        .select("block", "bit", explode(chunks).alias("piece"))
        .withColumn("start", explode(starts))
        .withColumn("trigram", substring("piece", col("start"), 3).cast("string"))
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("bits"))
    )


def candidates(index_df: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each ``block`` with a candidate, and ``bitmaps`` of the documents satisfying each query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    postings = map_from_entries(collect_list(struct("trigram", "bits"))).alias(
        "postings"
    )
    blocks_df = (
        index_df.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings)
    )
    bitmaps_df = blocks_df.select(
        "block", array([_query_bitmap(query) for query in queries]).alias("bitmaps")
    )
    return bitmaps_df.filter(exists("bitmaps", lambda bits: bits != 0))


def _query_bitmap(query: TrigramQuery | str) -> Column:
    if isinstance(query, str):
        return coalesce(col("postings")[query], lit(0))
    bitmaps = map(_query_bitmap, query.parts)
    if query.needs_all:
        return reduce(lambda acc, bitmap: acc.bitwiseAND(bitmap), bitmaps)
    return reduce(lambda acc, bitmap: acc.bitwiseOR(bitmap), bitmaps)


def _analyze_sequence(items: Iterable[tuple[Any, Any]]) -> _MatchInfo:
    exact_strings, conjuncts = _EMPTY_MATCH, []
    for match_info in (_analyze_item(*item) for item in items):
        if isinstance(match_info, TrigramQuery):
            exact_strings, conjuncts = _EMPTY_MATCH, [
                *conjuncts,
                exact_strings,
                match_info,
            ]
        elif len(exact_strings) * len(match_info) > _MAX_STRINGS:
            exact_strings, conjuncts = match_info, [*conjuncts, exact_strings]
        else:
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in match_info
            )
    return (
        _all_of(map(_to_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_item(opcode: Any, operand: Any) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_characters([operand])
        case syntax.IN:
            return _analyze_character_class(operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _EMPTY_MATCH
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            branches = [_analyze_sequence(branch) for branch in operand[1]]
            if any(isinstance(branch, TrigramQuery) for branch in branches):
                return _any_of(map(_to_query, branches))
            return frozenset().union(*branches)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if min_count:
                prefix_info = _analyze_sequence(list(body) * min(min_count, 3))
                return (
                    prefix_info
                    if min_count == max_count <= 3
                    else _to_query(prefix_info)
                )
            body_info = _analyze_sequence(body)
            return (
                body_info | _EMPTY_MATCH
                if max_count == 1 and not isinstance(body_info, TrigramQuery)
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyze_character_class(members: list[tuple[Any, Any]]) -> _MatchInfo:
    if (syntax.LITERAL, ord("[")) in members:
        raise re.error("Java may read this as a class within a class")
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return MATCH_ALL
    ranges = [
        operand if opcode is syntax.RANGE else (operand, operand)
        for opcode, operand in members
    ]
    if sum(high - low + 1 for low, high in ranges) > _MAX_CLASS_SIZE:
        return MATCH_ALL
    return _analyze_characters(
        [code for low, high in ranges for code in range(low, high + 1)]
    )


def _analyze_characters(code_points: list[int]) -> _MatchInfo:
    """Return the lowercased characters, or ``MATCH_ALL`` if any is not printable ASCII.

    Only printable ASCII is guaranteed to be a single byte in the lowercased text.
    """
    if all(0x20 <= code < 0x7F for code in code_points):
        return frozenset(chr(code).lower() for code in code_points)
    return MATCH_ALL


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    minimal_strings = [
        string
        for string in known
        if not any(other in string for other in known - {string})
    ]
    return _any_of(
        _all_of(string[start : start + 3] for start in range(len(string) - 2))
        for string in sorted(minimal_strings)
    )


def _all_of(parts: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(parts)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)
