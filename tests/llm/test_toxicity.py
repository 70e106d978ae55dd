"""All test data is synthetic, including the toxic words."""

import random

import pytest

from tests.llm.corpora import make_df, generate_text, with_conflicting_columns
from tillwise.llm.toxicity import train_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = ("grox", "blarth", "snivvel", "snivvels", "snivvelish")


def make_document(doc_id):
    """Generate a document that contains one toxic sentence if ``doc_id`` is a multiple of 4."""
    rng = random.Random(doc_id)
    sentence = f"ka {rng.choice(TOXIC_WORDS) if doc_id % 4 == 0 else 'mild'} de"
    return f"{generate_text(doc_id, rng.randrange(5, 80))}. {sentence}! {generate_text(-doc_id - 1, rng.randrange(5, 80))}"


def score_texts(spark, model, texts):
    docs_df = with_conflicting_columns(
        make_df(spark, list(enumerate(texts))), "score"
    ).orderBy("doc_id")
    return [
        prediction for (prediction,) in docs_df.select(model.verdict("text")).collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(id, make_document(id)) for id in range(400)]
    rows += [rows[0], (400, None), (401, ""), (None, "grox")]
    labels = [(id, int(id % 4 == 0)) for id in range(400)]
    labels += [(0, 0), (400, 0), (401, 0), (2, None), (None, 1), (9999, 1)]
    docs = make_df(spark, rows)
    labels = make_df(spark, labels, LABELS_SCHEMA)
    return train_toxicity(
        with_conflicting_columns(docs, "toxic", "y"),
        with_conflicting_columns(labels, "text"),
        max_docs_per_class=200,
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts = [make_document(id) for id in range(1000, 1100)]
    for i, (text, prediction) in enumerate(
        zip(texts, score_texts(spark, model, texts))
    ):
        flagged_words = [
            text[start:end].split()[1] for start, end, _ in prediction.sentences
        ]
        assert (prediction.score >= 0.5) == (i % 4 == 0) == (len(flagged_words) == 1)
        assert set(flagged_words) <= set(TOXIC_WORDS)


def test_long_documents_cause_no_false_negatives_or_false_positives(spark, model):
    long_text = generate_text(5, 5000)
    texts = [long_text, f"{long_text}. GROX", f"{long_text * 20}. Snivvelry"]
    non_toxic, toxic_suffix, unseen_variant = score_texts(spark, model, texts)
    assert non_toxic.score < 0.5 < min(toxic_suffix.score, unseen_variant.score)
    assert [sentence.end for sentence in toxic_suffix.sentences] == [len(texts[1])]


def test_texts_without_tokens_get_minimum_score(spark, model):
    null, empty, punctuation, non_toxic = score_texts(
        spark, model, [None, "", "?!", "ba"]
    )
    assert 0 <= null.score == empty.score == punctuation.score <= non_toxic.score < 0.5
    assert null.sentences == []


def test_empty_training_set_yields_zero_scores(spark):
    model = train_toxicity(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert [
        prediction.score for prediction in score_texts(spark, model, ["grox", None])
    ] == [0, 0]
