import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import row_counts
from tests.llm import brute_force
from tests.llm.corpora import make_df, generate_text, with_conflicting_columns
from tillwise.llm.hamming_trie import find_near_edges, find_near_pairs
from tillwise.llm.simhash_dedup import drop_near_duplicates, fingerprint, simhash_groups

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "one  TWO",
    "a b c",
    "É é x\x0by\x1cz",
    "a a a a a b",
]


def generate_clustered_values(count, seed):
    """Generate 64-bit values within Hamming distance 4 of one of three centres, plus uniform noise."""
    rng = random.Random(seed)
    centres = [0, 2**64 - 1, 0x7FFF_0000_AAAA_5555]
    flip_masks = [
        sum(1 << n for n in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(count)
    ]
    clustered = {rng.choice(centres) ^ mask for mask in flip_masks}
    return np.array(
        sorted(clustered | {rng.getrandbits(64) for _ in range(count // 4)}), np.uint64
    )


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_simhash(spark, width):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200), generate_text(2, 70_000)])
    )
    actual = make_df(spark, rows).select("doc_id", fingerprint("text", width)).collect()
    expected = {id: brute_force.simhash(text, width) for id, text in rows}
    assert {id: value % 2**64 for id, value in actual} == expected


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_traversal_finds_each_near_pair_once(budget):
    a = generate_clustered_values(400, seed=1)
    for b in (a, np.setdiff1d(generate_clustered_values(300, seed=2), a)):
        is_near = np.bitwise_count(a[:, None] ^ b) <= budget
        expected = np.argwhere(np.triu(is_near, 1) if b is a else is_near)
        assert (
            sorted(np.hstack(list(find_near_pairs(a, b, budget))).T.tolist())
            == expected.tolist()
        )


def test_splitting_skewed_prefixes_preserves_connected_components(spark):
    rng = random.Random(3)
    skewed_values = {rng.getrandbits(14) << 46 | rng.getrandbits(3) for _ in range(200)}
    values = skewed_values | {
        value ^ 1 << rng.randrange(60, 64) for value in sorted(skewed_values)[::9]
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in values]
    edges = find_near_edges(
        make_df(spark, signed_rows, "node bigint"), 2, subtrie_size=16
    ).collect()

    actual = [(a % 2**64, b % 2**64) for a, b in edges]
    expected = [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 2]
    assert brute_force.connected_components(
        values, actual
    ) == brute_force.connected_components(values, expected)


def test_groups_match_all_pairs_comparison(spark):
    variants = [generate_text(7, 1500) + f" ending{n}" * n for n in range(12)]
    rows = list(
        enumerate(
            [
                *variants,
                *EDGE_CASE_TEXTS,
                *[generate_text(8, 40)] * 30,
                generate_text(9, 40),
            ],
            -3,
        )
    )
    rows += [rows[0], rows[-1]]
    simhashes = {id: brute_force.simhash(text) for id, text in rows}
    near_pairs = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    component_ids = brute_force.connected_components(simhashes, near_pairs)
    assert any(simhashes[a] != simhashes[b] for a, b in near_pairs)

    groups_df = simhash_groups(
        with_conflicting_columns(make_df(spark, rows), "fingerprint", "component_id")
    )
    assert row_counts(groups_df.drop("fingerprint")) == Counter(
        (id, component_ids[id]) for id, _ in rows
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    rows = [(2, a), (1, a), (1, a), (None, a), (1, b), (None, c), (None, c), (None, d)]
    docs_df = with_conflicting_columns(
        make_df(spark, [*rows, (8, ""), (7, None)]), "copy_no"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(1, a), (1, b), (None, c), (None, d), (7, None)]
    assert row_counts(deduplicated_df.select("doc_id", "text")) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash_groups(make_df(spark, [])).collect() == []
