"""All test conversations are synthetic; some attempt to inject turn delimiters."""

import random
from collections import Counter
from hashlib import sha256

from tests.helpers import row_counts, get_executed_plan
from tests.llm.corpora import make_df, with_conflicting_columns
from tillwise.llm.chat_format import expand_replies, extract_target, parse_turns
from tillwise.llm.jobs import audit_chat_examples

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def test_each_reply_yields_one_example_with_full_context(spark):
    messages = zip(["user", "assistant"] * 3, ["Hi", "Hé 🙂", "Go", "Ok", "?"])
    turns = make_df(
        spark, [(1, n, *turn) for n, turn in enumerate(messages)][::-1], TURNS_SCHEMA
    )
    first, second = (
        expand_replies(with_conflicting_columns(turns, "n_turns"))
        .orderBy("n_turns")
        .collect()
    )
    assert first.text == "### user: Hi</turn>\n### assistant: Hé 🙂</turn>\n"
    assert second.text == first.text + "### user: Go</turn>\n### assistant: Ok</turn>\n"
    assert [row.text[row.loss_start : row.loss_end] for row in (first, second)] == [
        "Hé 🙂",
        "Ok",
    ]
    assert (first.is_last, second.is_last) == (False, True)


def test_arbitrary_text_and_roles_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        "\\",
        "#",
        "###",
        "### ",
        "</turn>",
        "</tur",
        "\n",
        ": ",
        r"\b",
        r"\h",
        r"\e",
        *"cé",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    messages = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(120)
    ]
    messages += [("assistant", "long " * 100_000)]
    turns = make_df(
        spark, [(7, n, *turn) for n, turn in enumerate(messages)], TURNS_SCHEMA
    )
    examples = expand_replies(turns, examples_per_task=7)
    actual = sorted(
        examples.select("n_turns", parse_turns("text"), extract_target()).collect()
    )
    reply_positions = [
        n for n, (role, _) in enumerate(messages, 1) if role == "assistant"
    ]
    assert list(map(tuple, actual)) == [
        (n, messages[:n], messages[n - 1][1]) for n in reply_positions
    ]


def test_handles_nulls_ties_and_unanswered_turns(spark):
    rows = [
        *[
            (1, None, "user", "last"),
            (1, 0, "user", "b"),
            (1, 0, "user", "a"),
            (1, 0, None, None),
        ],
        *[(1, 1, "assistant", "twice")] * 2,
        *[(None, 0, "assistant", None), (2, 0, "user", "alone")],
    ]

    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    transcript = (
        "\n\nuser\na\nuser\nb\nassistant\ntwice\nassistant\ntwice\nuser\nlast\n"
    )
    assert row_counts(
        audit_chat_examples(make_df(spark, rows, TURNS_SCHEMA)).drop("formatted_chars")
    ) == Counter(
        [
            (1, 6, hash_text(transcript), 10, hash_text("twicetwice"), 3),
            (None, 1, hash_text("assistant\n\n"), 0, hash_text(""), 1),
            (2, 1, hash_text("user\nalone\n"), 0, hash_text(""), 1),
        ]
    )


def test_formatting_uses_no_python_udfs(spark, capsys):
    plan = get_executed_plan(
        expand_replies(make_df(spark, [(1, 0, "assistant", "a")], TURNS_SCHEMA)), capsys
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_examples(spark):
    assert audit_chat_examples(make_df(spark, [], TURNS_SCHEMA)).collect() == []
