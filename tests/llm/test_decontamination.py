import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import make_df, generate_text, with_conflicting_columns
from tillwise.llm.bm25 import BlockMaxIndex, bm25_postings
from tillwise.llm.decontamination import with_leaks

ITEMS_SCHEMA = "item_id bigint, text string"


def collect_leaked_ids(df):
    return [
        [leak.item_id for leak in row.leaks] for row in df.orderBy("doc_id").collect()
    ]


@pytest.mark.parametrize("threshold", [0.1, 0.5, 0.9, 1.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    frequency = 1 / np.arange(2, 152) ** 0.7
    weights = (rng.random((90, 150)) < frequency) * rng.random((90, 150)) / frequency
    impacts = weights / weights.sum(axis=1, keepdims=True)
    copied_terms = (impacts > 0) & (rng.random((90, 150)) < 0.9)
    queries = copied_terms | (rng.random((90, 150)) < 3 * frequency)
    scores = queries @ impacts.T
    expected = {
        (query, entry): scores[query, entry]
        for query, entry in np.argwhere(scores >= threshold - 1e-9)
    }

    entries, terms = np.nonzero(impacts)
    index = BlockMaxIndex(terms, entries, impacts[entries, terms], threshold)
    actual = {
        (query, entry): score
        for query, entry, score in index.search(*np.nonzero(queries))
    }
    assert expected and actual == pytest.approx(expected)


def test_impacts_are_normalized_bm25_term_scores(spark):
    words = make_df(
        spark, [(0, 7), (0, 7), (0, 8), (1, 8)], "entry bigint, term bigint"
    )
    length_norm = 1.2 * (0.25 + 0.75 * 3 / 2)
    rare = math.log(1 + 1.5 / 1.5) * 2 * 2.2 / (2 + length_norm)
    common = math.log(1 + 0.5 / 2.5) * 2.2 / (1 + length_norm)
    expected = {
        (0, 7): rare / (rare + common),
        (0, 8): common / (rare + common),
        (1, 8): 1,
    }
    actual = {
        (entry, term): impact for entry, term, impact in bm25_postings(words).collect()
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("max_index_words", [2_000_000, 256])
def test_flags_only_contaminated_documents(spark, max_index_words):
    short = generate_text(1, 12)
    medium = generate_text(2, 50)
    long = generate_text(3, 400)
    words = medium.split()
    edited = " ".join(
        "changed" if offset % 15 == 7 else word for offset, word in enumerate(words)
    )
    cases = [
        *[
            (f"{generate_text(10, offset)} {medium} {generate_text(11, 90)}", [2])
            for offset in (0, 30, 63, 64, 100)
        ],
        (f"{generate_text(12, 40_000)} {short}", [1]),
        (f"{generate_text(13, 20)} {long} {medium}", [2, 3]),
        ("“" + ",\n".join(word.replace("a", "A") for word in words) + "”", [2]),
        (edited, [2]),
        (" ".join(words[:36]), [2]),
        (" ".join(sorted(words)), []),
        (" ".join(words[:10]), []),
        *[(generate_text(seed, 300), []) for seed in range(20, 30)],
        *[(None, []), ("", []), ("?!", [])],
    ]
    items = [
        (1, short),
        (2, medium),
        (2, medium),
        (3, long),
        (4, None),
        (5, ""),
        (6, generate_text(4, 30)),
    ]
    docs = make_df(spark, [(id, text) for id, (text, _) in enumerate(cases)])
    annotated = with_leaks(
        with_conflicting_columns(docs, "leaks"),
        make_df(spark, items, ITEMS_SCHEMA),
        max_index_words=max_index_words,
    )
    assert collect_leaked_ids(annotated) == [expected for _, expected in cases]


def test_questions_and_answers_are_verified_separately(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 20)
    unanswered = generate_text(3, 20)
    rows = [("pair", question, answer), (None, unanswered, None)]
    items = make_df(spark, rows, "item_id string, question string, answer string")
    docs = make_df(
        spark,
        [
            (1, f"{question} {answer}"),
            (2, question),
            (None, unanswered),
            (None, unanswered),
        ],
    )
    annotated = with_leaks(docs, items, question_col="question", answer_col="answer")
    actual = Counter(
        (
            row.doc_id,
            leak.item_id,
            leak.question_overlap,
            leak.answer_overlap,
            leak.start,
        )
        for row in annotated.collect()
        for leak in row.leaks
    )
    assert actual == {
        (1, "pair", 1, 1, 0): 1,
        (2, "pair", 1, 0, 0): 1,
        (None, None, 1, 1, 0): 2,
    }


def test_empty_benchmark_returns_no_leaks(spark):
    annotated = with_leaks(
        make_df(spark, [(1, "some words")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_leaked_ids(annotated) == [[]]
