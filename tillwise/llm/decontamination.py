"""Detect benchmark contamination in training documents.

Benchmark items are indexed for BM25, and every passage of every document is run as a query.
Candidate matches are then verified by n-gram overlap with the question and with the answer. The
index is shipped to the tasks, so the corpus is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwise.llm.arrays import hash_int64
from tillwise.llm.bm25 import BlockMaxIndex, bm25_postings
from tillwise.llm.texts import TokenizedTexts, iter_chunks
from tillwise.operators.ranking import running_sums
from tillwise.workspace import stage


@dataclass(frozen=True)
class LeakRules:
    """Window sizes and thresholds for leak detection.

    Passages are sliding windows of ``2 * stride`` words, starting every ``stride`` words. Items are
    indexed in segments of up to ``stride`` words, so a copied segment is fully contained in some
    passage. A passage retrieves a segment if it reaches at least the fraction ``min_score`` of that
    segment's maximum BM25 score.

    The overlap of a question or answer is the fraction of its words covered by n-grams of
    ``run_words`` words that the item shares with those passages. An item has leaked if both
    overlaps reach ``min_overlap``, or the question overlap alone reaches ``question_only_overlap``.
    """

    stride: int = 64
    min_score: float = 0.5
    run_words: int = 4
    min_overlap: float = 0.5
    question_only_overlap: float = 0.8


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    *,
    item_id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    rules: LeakRules = LeakRules(),
    max_index_words: int = 2_000_000,
) -> DataFrame:
    """Add a ``leaks`` column listing the benchmark items in each document, ordered by item id.

    Each leak has ``item_id``, the best passage ``score``, ``question_overlap``, ``answer_overlap``,
    and the ``start`` and ``end`` code point offsets of the passages that retrieved it. Case,
    punctuation and whitespace are ignored. Without ``answer_col``, the last third of an item's
    words is treated as its answer.

    At most ``max_index_words`` item words are sent to the tasks at a time. A larger benchmark
    takes several passes over the documents, with the same result.

    Each row is scanned independently and in full, regardless of its other columns, and an existing
    ``leaks`` column is overwritten. Null and empty texts have no leaks. An item without words
    matches nothing, a null or empty question or answer inherits the other's overlap, and items are
    deduplicated. Empty ``items`` yields no leaks, and empty ``docs`` yields no rows.
    """
    segments_per_pass = max(1, max_index_words // rules.stride)
    catalog = _build_item_catalog(
        items, item_id_col, question_col, answer_col, rules.stride
    )
    words = catalog.select(
        "first", "pieces", F.size("words").alias("size"), F.posexplode("words")
    )
    segment = F.floor(F.col("pos") * F.col("pieces") / F.col("size"))
    occurrences = words.select(
        (F.col("first") + segment).alias("entry"), F.col("col").alias("term")
    )
    postings = stage(bm25_postings(occurrences))

    segment_count = catalog.agg(F.sum("pieces")).first()[0] or 1
    for pass_idx in range(math.ceil(segment_count / segments_per_pass)):
        pass_items = catalog.where(
            F.floor(F.col("first") / segments_per_pass) == pass_idx
        )
        leaks = _LeakFinder(pass_items, postings, rules).leaks(text_col)
        if pass_idx:
            docs = stage(docs)
            leaks = F.concat("leaks", leaks)
        docs = docs.withColumn("leaks", leaks)
    return docs


def _build_item_catalog(
    items: DataFrame,
    id_col: str,
    question_col: str,
    answer_col: str | None,
    stride: int,
) -> DataFrame:
    """Tokenize and deduplicate the items, and assign each a range of index entries.

    Returns ``item_id``, the hashed ``words``, the question length in words (``asked``), the segment
    count (``pieces``) and the index entry of the first segment (``first``).
    """

    @F.arrow_udf("array<bigint>")
    def hash_words(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts(texts)
        return pa.ListArray.from_arrays(tokens.bounds.astype(np.int32), tokens.hashes())

    words = hash_words(question_col)
    question_length = F.size(words) if answer_col else F.ceil(F.size(words) * 2 / 3)
    words = F.concat(words, hash_words(answer_col)) if answer_col else words
    parsed = stage(
        items.select(id_col, words, question_length).toDF("item_id", "words", "asked")
    )
    with_counts = parsed.withColumn("pieces", F.ceil(F.size("words") / stride))
    distinct_items = with_counts.where(F.col("pieces") > 0).distinct()
    sort_keys = [F.col("item_id"), F.xxhash64("words", "asked")]
    with_offsets = running_sums(
        distinct_items, [], sort_keys, {"entry": F.col("pieces")}
    )
    return stage(
        with_offsets.select(*with_counts.columns, F.col("entry_before").alias("first"))
    )


class _LeakFinder:
    """BM25 index over a contiguous range of items, with their words for verifying candidates."""

    def __init__(self, catalog: DataFrame, postings: DataFrame, rules: LeakRules):
        items = catalog.toArrow().sort_by("first")
        segment_counts = items["pieces"].to_numpy()
        offset = items["first"][0].as_py() if len(items) else 0
        item_postings = postings.where(
            F.col("entry").between(offset, offset + int(segment_counts.sum()) - 1)
        ).toArrow()
        terms, entries, impacts = (
            item_postings[name].to_numpy() for name in ("term", "entry", "impact")
        )
        self._index = BlockMaxIndex(terms, entries - offset, impacts, rules.min_score)
        self._item_of_entry = np.repeat(np.arange(len(items)), segment_counts)
        self._items = items.combine_chunks()
        self._rules = rules

    def leaks(self, text_col: str) -> Column:
        score_fields = dict.fromkeys(
            ["score", "question_overlap", "answer_overlap"], pa.float64()
        )
        span_fields = dict.fromkeys(["start", "end"], pa.int64())
        return_type = pa.list_(
            pa.struct(
                {"item_id": self._items["item_id"].type, **score_fields, **span_fields}
            )
        )

        @F.arrow_udf(from_arrow_type(return_type))
        def find_leaks(texts: pa.Array) -> pa.Array:
            leaks = [[] for _ in range(len(texts))]
            for chunk in iter_chunks(texts):
                for text_idx, leak in self._find(TokenizedTexts(texts[chunk])):
                    leaks[chunk.start + text_idx].append(leak)
            return pa.array(leaks, return_type)

        return find_leaks(text_col)

    def _find(self, tokens: TokenizedTexts) -> Iterator[tuple[int, tuple]]:
        rules, hashes = self._rules, tokens.hashes()
        for (text_idx, item_idx), hits in sorted(
            self._retrieve(tokens, hashes).items()
        ):
            text_end = tokens.bounds[text_idx + 1]
            spans = [
                (start, min(start + 2 * rules.stride, text_end))
                for start in sorted(hits)
            ]
            question_overlap, answer_overlap = self._overlaps(
                item_idx, [hashes[start:end] for start, end in spans]
            )
            both_match = min(question_overlap, answer_overlap) >= rules.min_overlap
            if both_match or question_overlap >= rules.question_only_overlap:
                offset = tokens.origins[text_idx]
                char_span = (
                    tokens.starts[spans[0][0]] - offset,
                    tokens.ends[spans[-1][1] - 1] - offset,
                )
                item_id = self._items["item_id"][item_idx].as_py()
                yield text_idx, (
                    item_id,
                    max(hits.values()),
                    question_overlap,
                    answer_overlap,
                    *char_span,
                )

    def _retrieve(
        self, tokens: TokenizedTexts, hashes: np.ndarray
    ) -> dict[tuple[int, int], dict]:
        """Map each (text, item) pair to its matching passages' scores, keyed by starting word."""
        stride = self._rules.stride
        word_to_text = tokens.text_of_word()
        word_idx = np.arange(len(hashes))
        pos_in_text = word_idx - tokens.bounds[word_to_text]
        passage_starts = word_idx - pos_in_text % stride
        overlap_idx = np.flatnonzero(pos_in_text >= stride)
        queries = np.concatenate([passage_starts, passage_starts[overlap_idx] - stride])
        hits = defaultdict(dict)
        for start, entry, score in self._index.search(
            queries, np.append(hashes, hashes[overlap_idx])
        ):
            scores = hits[word_to_text.item(start), self._item_of_entry.item(entry)]
            scores[start] = max(score, scores.get(start, 0.0))
        return hits

    def _overlaps(
        self, item_idx: int, passages: list[np.ndarray]
    ) -> tuple[float, float]:
        words = self._items["words"][item_idx].values.to_numpy()
        width = min(self._rules.run_words, len(words))
        multipliers = (hash_int64(np.arange(width), 0) | 1).view(np.int64)

        def hash_ngrams(hashes: np.ndarray) -> list[int]:
            return (sliding_window_view(hashes, width) @ multipliers).tolist()

        seen = {
            ngram
            for passage in passages
            if len(passage) >= width
            for ngram in hash_ngrams(passage)
        }
        covered = (
            np.convolve([ngram in seen for ngram in hash_ngrams(words)], np.ones(width))
            > 0
        )
        parts = np.split(covered, [self._items["asked"][item_idx].as_py()])
        question_overlap, answer_overlap = (
            float((part if len(part) else covered).mean()) for part in parts
        )
        return question_overlap, answer_overlap
