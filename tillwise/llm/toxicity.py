"""Score documents for toxicity and flag the offending sentences.

Labels are document-level only. The model scores sentences by their words and word stems, and a
document is toxic if any sentence is (see :mod:`tillwise.llm.noisy_or`), so a toxic sentence is not
diluted in a long document. Scoring requires no shuffle.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.llm.arrays import run_starts
from tillwise.llm.noisy_or import Bags, fit_noisy_or, hazard, probability
from tillwise.llm.texts import TokenizedTexts, iter_chunks
from tillwise.workspace import stage, staged

_log = logging.getLogger(__name__)

PREDICTION_SCHEMA = (
    "score double, sentences array<struct<start: bigint, end: bigint, score: double>>"
)

_SENTENCE_ENDS = [ord(mark) for mark in ".!?\n。！？।"]
_STEM_LENGTHS = (3, 4, 5, 6, 7)
# G-test critical value for a significance level of about 0.005.
_MIN_G_STATISTIC = 7.9
_BAGS_PER_PART = 1000


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed word and stem weights, with the log odds of a neutral sentence and an empty text."""

    vocabulary: pd.Index
    weights: np.ndarray
    bias: float
    leak: float

    def verdict(self, text: Column | str, sentence_threshold: float = 0.5) -> Column:
        """Return a struct of the text's ``score`` from 0 to 1 and its flagged ``sentences``.

        Sentences scoring at least ``sentence_threshold`` are flagged, each with ``start`` and
        exclusive ``end`` in code points. If a text reaches the threshold but no single sentence
        does, its highest-scoring sentence is flagged. The score depends only on the full text, so
        identical texts score the same. Null and empty texts get the model's minimum score.
        """

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict(texts: pa.Array) -> pa.Array:
            predictions = [
                self._judge(texts[chunk], sentence_threshold)
                for chunk in iter_chunks(texts)
            ]
            return pa.concat_arrays(predictions)

        return predict(text)

    def _judge(self, texts: pa.Array, threshold: float) -> pa.Array:
        sentences = _Sentences(texts)
        sentence_ids, feature_ids = sentences.known_features(self.vocabulary)
        text_ids = sentences.text_of
        hazards = hazard(
            self.bias
            + np.bincount(sentence_ids, self.weights[feature_ids], len(text_ids))
        )
        text_scores = probability(
            hazard(self.leak) + np.bincount(text_ids, hazards, len(texts))
        )

        sentence_scores = probability(hazards)
        max_scores = np.zeros(len(texts))
        np.maximum.at(max_scores, text_ids, sentence_scores)
        is_flagged = (text_scores[text_ids] >= threshold) & (
            sentence_scores >= np.minimum(max_scores[text_ids], threshold)
        )
        spans = [
            sentences.starts[is_flagged],
            sentences.ends[is_flagged],
            sentence_scores[is_flagged],
        ]
        offsets = np.searchsorted(
            text_ids[is_flagged], np.arange(len(texts) + 1)
        ).astype(np.int32)
        flagged_sentences = pa.StructArray.from_arrays(spans, ["start", "end", "score"])
        fields = [
            pa.array(text_scores),
            pa.ListArray.from_arrays(offsets, flagged_sentences),
        ]
        return pa.StructArray.from_arrays(fields, ["score", "sentences"])


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    max_docs_per_class: int = 15_000,
    max_features: int = 50_000,
    max_occurrences: int = 5_000_000,
    penalty: float = 0.1,
    steps: int = 150,
) -> ToxicityModel:
    """Train a sentence-level model from documents labelled 1 (toxic) or 0.

    The model is fitted on a stratified sample: up to ``max_docs_per_class`` labelled ids per class,
    selected by hash and reweighted to the true class proportions. Spark selects up to
    ``max_features`` words and stems most strongly associated with the toxic class. Training uses as
    many whole sampled documents as fit within ``max_occurrences`` occurrences of those features.

    Null labels and null ids are dropped, an id with conflicting labels is toxic, and duplicate rows
    count once. With no toxic examples, including on empty input, every score is 0. Other columns
    are ignored.
    """
    binary_labels_df = labels_df.select(
        F.col(id_col).alias("id"), (F.col(label_col).cast("int") > 0).alias("y")
    )
    texts_df = docs_df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    doc_labels_df = binary_labels_df.dropna().groupBy("id").agg(F.max("y").alias("y"))
    doc_labels_df = stage(doc_labels_df.join(texts_df.select("id"), "id", "left_semi"))
    class_counts = dict(doc_labels_df.groupBy("y").count().collect())
    sampled_labels_df = union_by_name(
        doc_labels_df.where(F.col("y") == y)
        .orderBy(F.xxhash64("id"))
        .limit(max_docs_per_class)
        for y in (False, True)
    )
    sample_key = F.xxhash64("id", "text").alias("draw")
    examples_df = (
        texts_df.join(F.broadcast(sampled_labels_df), "id")
        .select(sample_key, "y", "text")
        .distinct()
    )
    with staged(examples_df) as sample_df:
        vocabulary = _select_features(sample_df, max_features)
        bags = _collect_bags(sample_df, vocabulary, class_counts, max_occurrences)
    weights, bias, leak = fit_noisy_or(bags, len(vocabulary), penalty, steps)
    if not any(batch.labels.any() for batch in bags):
        _log.warning("no toxic example to learn from: every text will pass")
        bias = leak = -np.inf
    return ToxicityModel(vocabulary[weights > 0], weights[weights > 0], bias, leak)


class _Sentences:
    """The text index, span and features of each sentence that contains at least one word."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts)
        terminators = np.flatnonzero(
            np.isin(words.characters, _SENTENCE_ENDS, kind="sort")
        )
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[0] = is_sentence_start[
            np.searchsorted(words.starts, terminators)
        ] = True
        bounds = np.flatnonzero(is_sentence_start)
        self.text_of = np.searchsorted(words.bounds, bounds[:-1], "right") - 1
        self.starts = words.starts[bounds[:-1]] - words.origins[self.text_of]
        self.ends = words.ends[bounds[1:] - 1] - words.origins[self.text_of]

        hashes = words.stem_hashes([len(words.characters), *_STEM_LENGTHS])
        # Invert whole-word hashes to distinguish a word from a stem with the same spelling.
        hashes[0] = ~hashes[0]
        valid_indices = np.flatnonzero(
            words.ends - words.starts >= np.c_[[0, *_STEM_LENGTHS]]
        )
        self.features = hashes.take(valid_indices)
        self.holders = np.tile(np.cumsum(is_sentence_start[:-1]) - 1, len(hashes)).take(
            valid_indices
        )

    def known_features(self, vocabulary: pd.Index) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (sentence index, vocabulary index) pairs for in-vocabulary features."""
        return _distinct_pairs(self.holders, vocabulary.get_indexer(self.features))


def _distinct_pairs(
    row_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    valid_indices = np.flatnonzero(feature_ids >= 0)
    pairs = np.sort(row_ids[valid_indices] << 32 | feature_ids[valid_indices])
    pairs = pairs[run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _select_features(sample_df: DataFrame, max_features: int) -> pd.Index:
    """Select the top features that are overrepresented in toxic documents, using a G-test."""
    class_counts = dict(sample_df.groupBy("y").count().collect())
    toxic_docs = class_counts.get(True, 0)
    clean_docs = class_counts.get(False, 0)
    toxic_share = toxic_docs / max(toxic_docs + clean_docs, 1)
    partial_counts_df = sample_df.mapInArrow(
        _count_features, "feature bigint, toxic bigint, clean bigint"
    )
    counts_df = partial_counts_df.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in ("toxic", "clean")]
    )

    def compute_g_term(toxic: Column, clean: Column) -> Column:
        cells = ((toxic, toxic_share), (clean, 1 - toxic_share))
        terms = [
            observed * F.log(F.try_divide(observed, (toxic + clean) * share))
            for observed, share in cells
        ]
        return 2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms)

    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = compute_g_term(toxic, clean) + compute_g_term(
        toxic_docs - toxic, clean_docs - clean
    )
    significant_df = counts_df.where(
        (toxic * clean_docs > clean * toxic_docs) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_features_df = (
        significant_df.orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature")
    )
    return pd.Index(np.sort(top_features_df.toArrow()["feature"].to_numpy()))


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            sentences = _Sentences(batch["text"][chunk])
            feature_ids, features = pd.factorize(sentences.features)
            text_ids, feature_ids = _distinct_pairs(
                sentences.text_of[sentences.holders], feature_ids
            )
            is_toxic = batch["y"][chunk].to_numpy(zero_copy_only=False)[text_ids]
            toxic_counts = np.bincount(feature_ids[is_toxic], minlength=len(features))
            clean_counts = np.bincount(feature_ids[~is_toxic], minlength=len(features))
            yield pa.record_batch(
                {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
            )


def _encode_texts(
    batches: Iterable[pa.RecordBatch], vocabulary: pd.Index
) -> Iterator[pa.RecordBatch]:
    """Encode each text as its sentence count and its ``sentence << 32 | feature`` pairs."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            rows = batch[chunk]
            sentences = _Sentences(rows["text"])
            sentence_ids, feature_ids = sentences.known_features(vocabulary)
            offsets = np.searchsorted(sentences.text_of, np.arange(len(rows) + 1))
            pairs = (
                sentence_ids - offsets[sentences.text_of[sentence_ids]]
            ) << 32 | feature_ids
            pair_lists = pa.ListArray.from_arrays(
                sentence_ids.searchsorted(offsets).astype(np.int32), pairs
            )
            columns = [rows["draw"], rows["y"], pa.array(np.diff(offsets)), pair_lists]
            yield pa.record_batch(columns, ["draw", "y", "sentences", "pairs"])


def _collect_bags(
    sample_df: DataFrame,
    vocabulary: pd.Index,
    class_counts: dict[bool, int],
    max_occurrences: int,
) -> list[Bags]:
    schema = "draw bigint, y boolean, sentences bigint, pairs array<bigint>"
    with staged(
        sample_df.mapInArrow(partial(_encode_texts, vocabulary=vocabulary), schema)
    ) as encoded_df:
        sizes = (
            encoded_df.select("draw", F.size("pairs").alias("size"))
            .toArrow()
            .sort_by("draw")
        )
        excess_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_occurrences
        ]
        capped_df = (
            encoded_df.where(F.col("draw") < int(excess_keys[0]))
            if len(excess_keys)
            else encoded_df
        )
        batches = capped_df.orderBy("draw").toArrow().to_batches(_BAGS_PER_PART)

    sample_counts = sum(
        np.bincount(_extract_labels(batch), minlength=2) for batch in batches
    )
    class_weights = np.array(
        [class_counts.get(y, 1) for y in (False, True)]
    ) / np.maximum(sample_counts, 1)
    return [
        _as_bags(batch, class_weights / class_weights.min())
        for batch in batches
        if len(batch)
    ]


def _as_bags(batch: pa.RecordBatch, class_weights: np.ndarray) -> Bags:
    pairs = batch["pairs"].flatten().to_numpy()
    labels = _extract_labels(batch)
    bag_ids = np.repeat(
        np.arange(len(batch)), batch["pairs"].value_lengths().to_numpy()
    )
    is_sentence_start = run_starts(bag_ids) | run_starts(pairs >> 32)
    featureless_counts = batch["sentences"].to_numpy() - np.bincount(
        bag_ids[is_sentence_start], minlength=len(batch)
    )
    index_arrays = (
        ids.astype(np.int32)
        for ids in (
            pairs & 0xFFFFFFFF,
            is_sentence_start.cumsum() - 1,
            bag_ids[is_sentence_start],
        )
    )
    return Bags(*index_arrays, featureless_counts, labels, class_weights[labels])


def _extract_labels(batch: pa.RecordBatch) -> np.ndarray:
    return batch["y"].cast(pa.int64()).to_numpy()
