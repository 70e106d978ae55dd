"""A trigram inverted index for finding the documents that a regular expression could match.

A pattern is compiled to a Boolean query over the trigrams that any match must contain, as in Cox's
"Regular Expression Matching with a Trigram Index" (2012). Postings are bitmaps over blocks of 64
ids, so intersection and union are bitwise operations, and a frequent trigram is spread over one
row per block. Building and searching the index use only built-in Spark functions.
"""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import or_
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_BITS = 6
# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 12


@dataclass(frozen=True)
class Query:
    """An AND (if ``needs_all``) or an OR of ``parts``, each a trigram or a nested query."""

    needs_all: bool
    parts: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        nested = (
            {part} if isinstance(part, str) else part.trigrams() for part in self.parts
        )
        return set().union(*nested)

    def bitmap(self, postings: Mapping[str, Column]) -> Column:
        """Combine per-trigram bitmaps into a bitmap of the documents that satisfy the query."""
        parts = sorted(self.parts, key=str)
        bitmaps = [
            postings[p] if isinstance(p, str) else p.bitmap(postings) for p in parts
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = Query(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Compile a regex to a case-insensitive query, or ``MATCH_ALL`` if no trigram is required."""
    return _as_query(_analyze_sequence(regex_parser.parse(pattern)))


def build_index(
    docs_df: DataFrame,
    doc_id: Column,
    text: Column,
    trigrams: Collection[str] | None = None,
) -> DataFrame:
    """Build the postings: a document bitmap (``bits``) per lowercase ``trigram`` and ``block``.

    ``doc_id`` must be a non-null bigint. Documents with the same id share their postings. If the
    queries are known in advance, pass their ``trigrams`` to keep the index small.
    """
    pattern = "..." if trigrams is None else _build_trie_pattern(sorted(trigrams))
    matches = F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?is)(?=({pattern}))"), 1)
    )
    posting_cols = posting_block(doc_id).alias("block"), posting_bit(doc_id).alias(
        "bit"
    )
    exploded_df = docs_df.select(*posting_cols, F.explode(matches).alias("raw"))
    return exploded_df.groupBy(F.lower("raw").alias("trigram"), "block").agg(
        F.bit_or("bit").alias("bits")
    )


def search_index(index_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return one row per ``block`` with candidates, with a bitmap column named after each query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))
    posting_map = F.map_from_entries(F.collect_list(F.struct("trigram", "bits"))).alias(
        "lists"
    )
    blocks_df = (
        index_df.filter(F.col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(posting_map)
    )
    postings = {
        key: F.zeroifnull(F.try_element_at("lists", F.lit(key))) for key in trigrams
    }
    bitmaps = [query.bitmap(postings).alias(name) for name, query in queries.items()]
    has_candidates = reduce(or_, [F.col(name) != 0 for name in queries])
    return blocks_df.select("block", *bitmaps).filter(has_candidates)


def posting_block(doc_id: Column) -> Column:
    """Return the posting block that contains a document id."""
    return F.shiftright(doc_id, _BLOCK_BITS)


def posting_bit(doc_id: Column) -> Column:
    """Return the bitmask for a document id within its posting block."""
    bit_index = doc_id.bitwiseAND((1 << _BLOCK_BITS) - 1).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _build_trie_pattern(words: list[str]) -> str:
    """Build a regex for sorted, equal-length words that tests each shared prefix only once."""
    branches = [
        rf"\x{ord(first):02x}" + _build_trie_pattern([word[1:] for word in group])
        for first, group in groupby(filter(None, words), key=lambda word: word[0])
    ]
    return f"(?:{'|'.join(branches)})" if len(branches) > 1 else "".join(branches)


# Analysis result for a subpattern: its exact strings, or a query that every match satisfies.
_MatchInfo = frozenset[str] | Query


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, exact_strings = [], frozenset([""])
    for info in (_analyze_node(str(opcode), argument) for opcode, argument in nodes):
        if isinstance(info, Query):
            conjuncts, exact_strings = [*conjuncts, exact_strings, info], frozenset(
                [""]
            )
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            conjuncts, exact_strings = [*conjuncts, exact_strings], info
        else:
            exact_strings = frozenset(
                head + tail for head in exact_strings for tail in info
            )
    return (
        _combine_queries(True, map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(opcode: str, argument) -> _MatchInfo:
    match opcode:
        case "LITERAL" if argument < 128:
            return frozenset([chr(argument).lower()])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return frozenset([""])
        case "SUBPATTERN":
            return _analyze_sequence(argument[-1])
        case "IN":
            return _analyze_alternation(
                [_analyze_node(str(member), value) for member, value in argument]
            )
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_repeats, max_repeats, body = argument
            if min_repeats:
                return _as_query(_analyze_sequence(list(body) * min(min_repeats, 3)))
            return (
                _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
                if max_repeats == 1
                else MATCH_ALL
            )
    return MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        if len(exact_strings := frozenset().union(*branches)) <= _MAX_EXACT_STRINGS:
            return exact_strings
    return _combine_queries(False, map(_as_query, branches))


def _as_query(known: _MatchInfo) -> Query:
    if isinstance(known, Query):
        return known
    trigram_sets = (
        frozenset(word[i : i + 3] for i in range(len(word) - 2)) for word in known
    )
    return _combine_queries(False, (Query(True, trigrams) for trigrams in trigram_sets))


def _combine_queries(needs_all: bool, queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if not needs_all and MATCH_ALL in parts:
        return MATCH_ALL
    parts -= {MATCH_ALL}
    return next(iter(parts)) if len(parts) == 1 else Query(needs_all, parts)
