import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tests.llm.corpora import make_df, with_conflicting_columns
from tillwise.llm.mixing import capped_targets, mix_sources, word_count
from tillwise.llm.splitting_tree import Node, assign_blocks_to_shards, permute, split

SIZED_DOCS_SCHEMA = "doc_id bigint, source string, words bigint"


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    assert capped_targets([100, 100], [3, 1], 200, 3) == [150, 50]
    assert capped_targets([10, 100, 890, 0], [5, 2, 1, 5], 1000, 3) == [30, 300, 670, 0]
    assert capped_targets([10, 90], [1, 0], 100, 3) == [30, 0]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_permute_returns_uncorrelated_permutation(size):
    permuted = permute(
        np.arange(size), np.full(size, size), np.full(size, 7, np.uint64)
    )
    assert sorted(permuted) == list(range(size))
    assert size < 100 or abs(np.corrcoef(permuted, np.arange(size))[0, 1]) < 0.1


def test_shard_quotas_match_global_shuffle_distribution():
    root = Node(0, 5, np.zeros(2, np.int64), np.array([30, 70]))
    samples = [list(split(root, 8, seed))[3].quotas[0] for seed in range(1500)]
    assert np.mean(samples) == pytest.approx(20 * 0.3, abs=0.15)
    assert np.var(samples) == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.12)


def test_distributed_tree_assigns_each_block_exactly_once(spark):
    quotas = [900, 0, 7, 400]
    assignments = assign_blocks_to_shards(spark, quotas, shards=600, seed=1).collect()
    all_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted((row.source_no, row.block) for row in assignments) == all_blocks
    sizes = Counter(row.shard for row in assignments)
    assert set(sizes) == set(range(600)) and set(sizes.values()) == {2, 3}


def test_mix_meets_targets_shuffles_shards_and_is_deterministic(spark):
    def build_mix(docs):
        weights = {"hot": 1, "small": 5, None: 2}
        return mix_sources(docs, weights, F.col("words"), block_size=50, min_shards=4)

    rng = random.Random(0)
    sources = ["hot"] * 600 + ["small"] * 30 + [None] * 200 + ["unweighted"] * 20
    rows = [(id, source, rng.randrange(1, 40)) for id, source in enumerate(sources)]
    rows += [rows[610], (None, "small", 5), (900, "hot", None), (901, "small", 0)]
    docs = with_conflicting_columns(
        make_df(spark, rows, SIZED_DOCS_SCHEMA), "size", "shard", "target"
    )
    mix = build_mix(docs)
    report = mix.report().toPandas().fillna({"source": ""})
    examples = mix.examples().collect()

    total_size = report["size"].sum()
    small_size = report[report.source == "small"]["size"].sum()
    size_per_weight = (total_size - 3 * small_size) / 3
    for source, target in {
        "small": 3 * small_size,
        "hot": size_per_weight,
        "": 2 * size_per_weight,
        "unweighted": 0,
    }.items():
        subset = report[(report.source == source) & (report["size"] > 0)]
        assert subset.target.tolist() == pytest.approx([target] * len(subset))
        assert abs(subset.taken.sum() - target) <= 20
        assert (
            subset.copies.max() - subset.copies.min() <= 1 and subset.copies.max() <= 3
        )
    assert len(report) == len(rows) and len(examples) == report.copies.sum()
    assert examples[0]["with.dot"] == "extra"

    for shard in range(4):
        subset = sorted(
            (row for row in examples if row.shard == shard),
            key=lambda row: row.position,
        )
        assert [row.position for row in subset] == list(range(len(subset)))
        assert sum(row.words for row in subset) == pytest.approx(
            total_size / 4, rel=0.1
        )
        assert len({row.source for row in subset[:60]}) == 3
    compare_cols = "doc_id", "epoch", "shard", "position"
    rerun = build_mix(docs.repartition(3)).examples().select(*compare_cols)
    assert row_counts(rerun) == Counter(
        tuple(row[name] for name in compare_cols) for row in examples
    )


def test_word_count_splits_on_ascii_whitespace_only(spark):
    texts = [None, "", " \t", "a\x0bb\rc", "a b\x1cc", "word " * 200_000]
    counts = make_df(spark, list(enumerate(texts))).select(word_count("text")).collect()
    assert [count for (count,) in counts] == [0, 0, 0, 3, 1, 200_000]


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(make_df(spark, [], SIZED_DOCS_SCHEMA), {}, F.col("words"))
    assert mix.report().collect() == mix.examples().collect() == []
