"""Credential scanning that uses a trigram index to skip most rules for most documents.

Each rule's pattern is compiled to an index query (:mod:`tillwise.llm.trigram_index`) and evaluated
only on the resulting candidates. Rules with no required trigram run on every document. Results are
identical to a full scan with every rule. Only built-in Spark functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm import trigram_index
from tillwise.llm.trigram_index import MATCH_ALL, trigram_query
from tillwise.operators.joins import fits_broadcast
from tillwise.workspace import stage


@dataclass(frozen=True)
class Rule:
    """A ``kind`` of secret and its regex ``pattern``, in syntax common to Python and Java.

    ``group`` is the capture group holding the secret (0 for the whole match) and must end where
    the match ends. Matches are leftmost and non-overlapping. Secrets shorter than ``min_length``
    are filtered out after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self):
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern for {self.kind} matches an empty text")


# Generic patterns: assignments to credential-like names, cloud access key ids, long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of specific credentials. The index makes the cost of each rule negligible.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("google_api_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

SPANS_TYPE = "array<struct<start: bigint, rule: int, end: bigint, kind: string, match_start: bigint>>"


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    rules: Sequence[Rule] = BASE_RULES + FORMAT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each input row's integer id and its ``secrets``, sorted by start offset, then rule.

    Each secret has ``start`` and exclusive ``end`` offsets in code points, plus its ``rule`` index
    and ``kind``. ``match_start`` is the offset of the full match, e.g. the name in an assignment.
    ``index`` is a persisted result of :func:`index_documents` for the same documents. If omitted,
    only the trigrams needed by the rules are indexed.

    Null text is treated as empty, and long texts are not truncated. Ids may be null or duplicated,
    since the index is only a prefilter and each row is verified independently. Other columns are
    ignored, and empty input returns no rows.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.col(id_col), _doc_number(id_col), text).toDF(
        "id", "number", "text"
    )
    doc_number, text = F.col("number"), F.col("text")
    queries = {f"rule_{i}": trigram_query(rule.pattern) for i, rule in enumerate(rules)}
    queries = {name: query for name, query in queries.items() if query != MATCH_ALL}
    if queries:
        if index is None:
            query_trigrams = set().union(
                *(query.trigrams() for query in queries.values())
            )
            index = trigram_index.build_index(texts, doc_number, text, query_trigrams)
        candidates = stage(trigram_index.search_index(index, queries))
        candidates = candidates.hint(
            "broadcast" if fits_broadcast(candidates) else "shuffle_hash"
        )
        with_block = texts.withColumn("block", trigram_index.posting_block(doc_number))
        texts = with_block.join(candidates, "block", "left")

    def apply_rule(rule_index: int, rule: Rule) -> Column:
        spans = _find_spans(text, rule_index, rule)
        if (name := f"rule_{rule_index}") not in queries:
            return spans
        is_candidate = (
            F.col(name).bitwiseAND(trigram_index.posting_bit(doc_number)) != 0
        )
        return F.when(is_candidate, spans).otherwise(_empty_spans())

    secrets = F.concat(
        _empty_spans(), *[apply_rule(i, rule) for i, rule in enumerate(rules)]
    )
    return texts.select(
        F.col("id").alias(id_col), F.sort_array(secrets).alias("secrets")
    )


def index_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Build a full trigram index that can be persisted and reused with any set of rules."""
    return trigram_index.build_index(docs, _doc_number(id_col), F.col(text_col))


def _doc_number(id_col: str) -> Column:
    return F.coalesce(F.col(id_col).cast("bigint"), F.lit(0))


def _empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def _find_spans(text: Column, rule_index: int, rule: Rule) -> Column:
    """Find secret spans by summing gap and match lengths, as Spark does not return match offsets."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, rule.pattern)
    lengths = F.zip_with(
        gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
    )

    def build_span(end: Column, hit: Column) -> Column:
        start = end - F.length(hit.secret)
        match_start = end - F.length(hit.match)
        span = F.struct(start, F.lit(rule_index), end, F.lit(rule.kind), match_start)
        return F.when(F.length(hit.secret) >= rule.min_length, span)

    secrets = F.regexp_extract_all(text, pattern, rule.group)
    hits = F.arrays_zip(matches.alias("match"), secrets.alias("secret"))
    spans = F.array_compact(F.zip_with(_prefix_sums(lengths), hits, build_span)).cast(
        SPANS_TYPE
    )
    return F.when(text.rlike(rule.pattern), spans).otherwise(_empty_spans())


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by adding copies shifted by 1, 2, 4, etc.; appending would be quadratic."""

    def add_shifted(sums: Column, shift: Column) -> Column:
        shifted = F.concat(
            F.array_repeat(F.lit(0), shift), F.slice(sums, 1, F.size(sums) - shift)
        )
        next_sums = F.zip_with(sums, shifted, lambda x, y: x + y)
        return F.when(shift < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([1 << power for power in range(31)]), values, add_shifted)
