import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns
from tillwise.llm.string_sort import multikey_quicksort
from tillwise.llm.suffix_dedup import remove_duplicate_substrings


def assert_equals_brute_force(spark, rows, min_length, **kwargs):
    docs_df = with_conflicting_columns(make_df(spark, rows), "spans", "kept", "n_bytes")
    actual = remove_duplicate_substrings(
        docs_df, min_length=min_length, **kwargs
    ).collect()

    def normalize_rows(results):
        return Counter(
            (id, n, *map(tuple, spans), bytes(kept)) for id, n, spans, kept in results
        )

    assert normalize_rows(actual) == normalize_rows(
        brute_force.repeated_bytes(rows, min_length)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0" * 6, b"\0\0\0\0\0a", b"\xff" * 6]), min_size=3)
    )
)
def test_multikey_quicksort_sorts_and_flags_first_occurrences(chunk_lists):
    strings = [b"".join(chunks[:3]) for chunks in chunk_lists]
    order, is_first = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 18)
    )
    sorted_strings = [strings[i] for i in order]
    assert sorted(order) == list(range(len(strings))) and sorted_strings == sorted(
        strings
    )
    assert is_first.tolist() == [
        a != b for a, b in zip(sorted_strings, [None, *sorted_strings])
    ]


def test_handles_edge_case_rows_and_min_length_duplicates(spark):
    passage = generate_text(1, 60)
    long_text = generate_text(2, 30_000)
    min_length_text = "0123456789" * 3 + "é" * 10
    rows = [
        (1, f"{passage} {passage}"),
        (2, f"{generate_text(3, 20)}{passage}{generate_text(4, 20)}"),
        *[
            (3, f"<{min_length_text}>"),
            (4, f"[{min_length_text}]"),
            (5, f"({min_length_text[1:]})"),
            (6, min_length_text),
        ],
        *[
            (7, "x" * 30),
            (8, "x" * 30),
            (9, "x" * 60),
            (10, "x" * 5000),
            (11, "\0" * 70),
        ],
        *[
            (12, None),
            (13, ""),
            (14, "\0" * 50),
            (15, long_text),
            (16, long_text[70_001:150_000]),
        ],
        *[
            (17, generate_text(5, 30)),
            (17, generate_text(5, 30)),
            (17, passage),
            (None, passage),
            (-4, min_length_text * 2),
        ],
    ]
    assert_equals_brute_force(spark, rows, 50)


def test_frequent_passage_is_deduplicated_across_buckets(spark, as_if_large):
    rng = random.Random(1)

    def generate_noise(length):
        return "".join(rng.choices("ab", k=length))

    rows = [
        (id, generate_noise(15) + "the same old passage" + generate_noise(id % 40))
        for id in range(300)
    ]
    rng.shuffle(rows)
    assert_equals_brute_force(spark, rows, 14, bucket_bytes=500, passes=2)


def test_many_spans_splitting_multibyte_characters_preserve_remaining_bytes(spark):
    # The characters around each passage differ between the texts, but the adjacent UTF-8 bytes match.
    passages = [f"{i:04d}" * 3 for i in range(3000)]
    rows = [
        (1, "|".join(f"é{passage}é" for passage in passages)),
        (2, "/".join(f"ĩ{passage}è" for passage in passages)),
    ]
    assert_equals_brute_force(spark, rows, 14, passes=1)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_df(spark, []), passes=2).collect() == []


def test_rejects_min_length_too_short_for_anchors(spark):
    with pytest.raises(ValueError, match="shortest repeat"):
        remove_duplicate_substrings(make_df(spark, []), min_length=5)


def test_as_text_drops_characters_split_by_span_boundaries(spark):
    passage = generate_text(77, 30)
    # The characters adjacent to the passage share UTF-8 bytes: é with ©, and the two emoji.
    rows = [
        (1, f"é{passage}😀"),
        (2, f"añ©{passage}😁ßc"),
        (3, f"©{passage}"),
        (4, None),
    ]
    result_df = remove_duplicate_substrings(
        make_df(spark, rows), as_text=True, passes=1
    ).select("doc_id", "kept")
    assert dict(result_df.collect()) == {1: rows[0][1], 2: "añßc", 3: "", 4: ""}
