"""Build a trigram inverted index and compile regular expressions into Boolean queries over it (based on Cox, 2012)."""

import operator
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.corpus import texts

# A subpattern that matches more strings than this is treated as a wildcard, which only makes the query less selective.
MAX_EXACT_STRINGS = 16
# Nested character classes and Unicode case folding, which Spark and Python interpret differently.
_UNSUPPORTED_SYNTAX = re.compile(r"\[[^\]]*\[|\(\?[a-z]*u")


@dataclass(frozen=True)
class Query:
    """Boolean query over ``terms``: AND if ``needs_all`` is true, otherwise OR. Each term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def over(self, postings: Mapping[str, Column]) -> Column:
        """Evaluate the query by combining the trigrams' posting bitmaps with bitwise AND and OR."""
        bitmaps = [
            postings[term] if isinstance(term, str) else term.over(postings)
            for term in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


def trigram_query(pattern: str) -> Query | None:
    """Return a query satisfied by every text that matches ``pattern``, or None if no required trigram can be derived."""
    if _UNSUPPORTED_SYNTAX.search(pattern):
        return None
    try:
        return _analyze_sequence(syntax.parse(pattern)).required()
    except re.error:
        return None


def build_trigram_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of the lowercased texts' byte trigrams, with columns ``trigram``, ``block`` and ``members``.

    A block covers 64 consecutive ids, and ``members`` is a bitmap of the documents in it that contain the trigram.
    The index can be persisted and reused for any pattern. If it is not persisted, Spark computes only the postings
    that a query reads. Texts shorter than three bytes and rows with a null id have no postings.
    """
    lowercased = (
        texts(docs)
        .dropna()
        .select("doc_id", F.lower("text").cast("binary").alias("bytes"))
    )
    starts = F.when(F.length("bytes") >= 3, F.sequence(F.lit(1), F.length("bytes") - 2))
    positions = lowercased.withColumn("start", F.explode(starts))
    # CRC32 is collision-free for three-byte inputs, and Spark compiles an integer IN filter to a switch statement.
    trigram = (F.crc32(F.substring("bytes", F.col("start"), F.lit(3))) - 2**31).cast(
        "int"
    )
    doc_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _offset_in_block())
    return positions.groupBy(trigram.alias("trigram"), block().alias("block")).agg(
        F.bit_or(doc_bit).alias("members")
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with a document that satisfies any query, along with one ``candidates`` bitmap per query."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    trigram_codes = {
        trigram: zlib.crc32(trigram.encode()) - 2**31 for trigram in query_trigrams
    }
    postings_by_block = (
        index.where(F.col("trigram").isin(*trigram_codes.values()))
        .groupBy("block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trigram", "members"))).alias(
                "postings"
            )
        )
    )
    postings = {
        trigram: F.coalesce(F.col("postings")[code], F.lit(0))
        for trigram, code in trigram_codes.items()
    }
    results = postings_by_block.select(
        "block",
        F.array(*[query.over(postings) for query in queries]).alias("candidates"),
    )
    return results.where(F.exists("candidates", lambda bitmap: bitmap != 0))


def block() -> Column:
    """Return the id of the block that contains the document's postings."""
    return F.shiftright("doc_id", 6)


def bitmap_contains_doc(bitmap: Column) -> Column:
    """Return whether the document's bit is set in a bitmap for its block. A null bitmap yields false."""
    return F.getbit(bitmap, _offset_in_block()).eqNullSafe(1)


def _offset_in_block() -> Column:
    return F.col("doc_id").bitwiseAND(63).cast("int")


class _RegexInfo(NamedTuple):
    """Analysis of a subpattern: the exact strings it matches (``spellings``), a ``query`` they satisfy, or neither."""

    spellings: frozenset[str] | None = None
    query: Query | None = None

    def required(self) -> Query | None:
        if self.spellings is None:
            return self.query
        return _or_query(
            _and_query(text[i : i + 3] for i in range(len(text) - 2))
            for text in sorted(self.spellings)
        )


_EMPTY_STRING_SET = frozenset([""])


def _and_query(terms: Iterable[Query | str | None]) -> Query | None:
    unique_terms = tuple(dict.fromkeys(filter(None, terms)))
    return Query(True, unique_terms) if unique_terms else None


def _or_query(terms: Iterable[Query | None]) -> Query | None:
    unique_terms = tuple(dict.fromkeys(terms))
    return Query(False, unique_terms) if all(unique_terms) else None


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Concatenate the exact strings of adjacent nodes, up to the next wildcard, so that trigrams can span nodes."""
    exact_strings, subqueries = _EMPTY_STRING_SET, []
    for info in (_analyze_node(*node) for node in nodes):
        if (
            info.spellings
            and len(exact_strings) * len(info.spellings) <= MAX_EXACT_STRINGS
        ):
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info.spellings
            )
        else:
            subqueries += [_RegexInfo(exact_strings).required(), info.query]
            exact_strings = info.spellings or _EMPTY_STRING_SET
    return (
        _RegexInfo(
            query=_and_query([*subqueries, _RegexInfo(exact_strings).required()])
        )
        if subqueries
        else _RegexInfo(exact_strings)
    )


def _analyze_node(kind: int, argument) -> _RegexInfo:
    if kind is syntax.LITERAL:
        return _analyze_char_class([argument])
    if kind is syntax.RANGE:
        return _analyze_char_class(range(argument[0], argument[1] + 1))
    if kind is syntax.IN:
        return _analyze_alternation([_analyze_node(*member) for member in argument])
    if kind is syntax.BRANCH:
        return _analyze_alternation(
            [_analyze_sequence(branch) for branch in argument[1]]
        )
    if kind is syntax.SUBPATTERN:
        return _analyze_sequence(argument[-1])
    if kind in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return _RegexInfo(_EMPTY_STRING_SET)
    if kind in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = argument
        if min_repeats > 0:
            return _RegexInfo(
                query=_analyze_sequence(list(body) * min(min_repeats, 3)).required()
            )
        if max_repeats == 1:
            return _analyze_alternation(
                [_RegexInfo(_EMPTY_STRING_SET), _analyze_sequence(body)]
            )
    return _RegexInfo()


def _analyze_char_class(code_points: Sequence[int]) -> _RegexInfo:
    """Expand a character class into exact strings. ASCII only, because lowercasing is otherwise context-dependent."""
    if len(code_points) > MAX_EXACT_STRINGS or max(code_points) > 127:
        return _RegexInfo()
    return _RegexInfo(frozenset(chr(code_point).lower() for code_point in code_points))


def _analyze_alternation(branches: Sequence[_RegexInfo]) -> _RegexInfo:
    if all(branch.spellings for branch in branches):
        exact_strings = reduce(operator.or_, (branch.spellings for branch in branches))
        if len(exact_strings) <= MAX_EXACT_STRINGS:
            return _RegexInfo(exact_strings)
    return _RegexInfo(query=_or_query(branch.required() for branch in branches))
