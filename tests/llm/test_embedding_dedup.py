import math
from collections import Counter

import numpy as np
import pytest

from tests.helpers import row_counts
from tests.llm import brute_force
from tests.llm.corpora import make_df, with_conflicting_columns
from tillwise.llm.embedding_dedup import embedding_groups
from tillwise.llm.link_counts import count_links, assign_blocks, plan_tiles
from tillwise.llm.spill_forest import SpillForest

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_vector(vector, cosine, rng):
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return unit * cosine + orthogonal / np.linalg.norm(orthogonal) * math.sqrt(
        1 - cosine**2
    )


def test_groups_and_link_counts_match_brute_force(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(0)
    centre, start, *unrelated = rng.standard_normal((60, 16))
    cluster = [
        rotate_vector(centre, cosine, rng) for cosine in rng.uniform(0.975, 1, 90)
    ]
    chain = [start]
    for _ in range(15):
        chain.append(rotate_vector(chain[-1], 0.985, rng))
    borderline = [
        rotate_vector(unrelated[0], 0.98001, rng),
        rotate_vector(unrelated[1], 0.97999, rng),
    ]
    vectors = [
        *cluster,
        *[cluster[0]] * 40,
        *(centre * 2**n for n in range(20)),
        *chain,
        *borderline,
    ]
    labelled = [(vector.tolist(), 0) for vector in vectors + unrelated]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0],
    ]
    labelled += [(vector, 0) for vector in edge_cases * 2] + [
        (centre.tolist(), None)
    ] * 2
    rows = [
        (500 - id, *row) for id, row in enumerate([*labelled, (centre.tolist(), 1)])
    ]

    embeddings = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "kept", "copies", "digest"
    )
    forest = SpillForest(leaf_size=32, cell_size=128)
    actual = embedding_groups(embeddings, within="label", forest=forest, tile_size=25)
    expected = brute_force.cosine_groups(rows, 0.98).items()
    assert row_counts(actual) == Counter(
        (id, degree, min_id, id == min_id) for id, (degree, min_id) in expected
    )


def test_large_core_only_group_counts_each_link_once(spark):
    near_duplicates = 1 + np.random.default_rng(2).normal(0, 0.001, (60, 8))
    rows = [(id, vector.tolist(), 0) for id, vector in enumerate(near_duplicates)]
    actual = embedding_groups(make_df(spark, rows, VECTORS_SCHEMA), tile_size=10)
    assert row_counts(actual.select("n_links", "component_id")) == {(59, 0): 60}


@pytest.fixture
def arc():
    """Vectors forming one elongated group: two dense clusters connected by a sparse chain."""
    rng = np.random.default_rng(3)
    angles = np.concatenate(
        [rng.normal([0, 3], 0.01, (250, 2)).ravel(), np.linspace(0, 3, 300)]
    )
    return np.column_stack(
        [np.cos(angles), np.sin(angles), rng.normal(0, 0.005, (800, 6))]
    )


def make_members_df(spark, vectors):
    rows = [
        (node, 0, 1 + node % 3, len(vectors), vector.tolist())
        for node, vector in enumerate(vectors)
    ]
    schema = (
        "node bigint, label bigint, copies bigint, size bigint, vector array<double>"
    )
    return make_df(spark, rows, schema)


def test_elongated_group_link_counts_match_brute_force(spark, arc):
    unit_vectors = arc / np.linalg.norm(arc, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.98) @ (1 + np.arange(len(arc)) % 3)
    assert row_counts(count_links(make_members_df(spark, arc), 0.98, 16)) == Counter(
        enumerate(expected)
    )


def test_prunes_most_block_pairs_in_elongated_group(spark, arc):
    assignments = assign_blocks(make_members_df(spark, arc), 0.98, 16)
    block_sizes = row_counts(assignments.select("is_core", "cell"))
    assert block_sizes.total() == len(arc) and max(block_sizes.values()) <= 32
    tiles, _ = plan_tiles(assignments, 0.98)
    assert tiles.count() < len(block_sizes) ** 2 / 5


def test_deep_trees_have_high_recall_at_threshold(spark):
    rng = np.random.default_rng(1)
    # Real embeddings share a mean direction, so hyperplanes through the origin split them unevenly.
    originals = rng.standard_normal((600, 48)) + 0.7
    vectors = [
        *originals,
        *(rotate_vector(vector, 0.9801, rng) for vector in originals),
    ]
    rows = [(node, vector.tolist(), 0) for node, vector in enumerate(vectors)]
    collinear = [(-1 - n, [2.0**n] * 48, 1) for n in range(100)]
    nodes = make_df(
        spark, rows + collinear, "node bigint, vector array<double>, group int"
    )

    edges = SpillForest(leaf_size=16, cell_size=64).links(nodes, 0.98).collect()
    pairs = {tuple(sorted(edge)) for edge in edges if edge.left >= 0}
    assert all(b - a == 600 for a, b in pairs) and len(pairs) >= 0.98 * 600
    component_ids = brute_force.connected_components(
        range(-100, 0), [edge for edge in edges if edge.left < 0]
    )
    assert set(component_ids.values()) == {-100}


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, [1.0, 0.0], 0),
        (1, [1.0, 0.0], 0),
        (None, [2.0, 0.0], 5),
        (None, [0.0, 1.0], 0),
    ]
    expected = {(1, 2, 1, True): 2, (None, 2, 1, False): 1, (None, 0, None, False): 1}
    assert (
        row_counts(embedding_groups(make_df(spark, rows, VECTORS_SCHEMA))) == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_groups(make_df(spark, [], VECTORS_SCHEMA), within="label").collect()
        == []
    )
