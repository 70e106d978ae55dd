import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tests.llm.corpora import make_df, with_conflicting_columns
from tillwise.llm.sharding import assign_shards, write_shards

RECORDS_SCHEMA = "doc_id bigint, rank bigint, weight bigint"


def shard(df, num_shards, **kwargs):
    return assign_shards(df, num_shards, F.col("rank"), F.col("weight"), **kwargs)


def test_hot_keys_and_duplicate_rows_are_balanced_in_key_order(spark):
    rng = random.Random(0)
    rows = [
        (id, rng.randrange(-(2**63), 2**63), rng.choice([1, 5, 60]))
        for id in range(3000)
    ]
    rows += [(id, 77, 20) for id in range(3000, 6000)] + [(None, 2**63 - 1, 20)] * 3000
    sharded_pdf = (
        shard(make_df(spark, rows, RECORDS_SCHEMA), 12)
        .toPandas()
        .sort_values(["shard", "slot"])
    )

    assert len(sharded_pdf) == len(rows) and sharded_pdf["rank"].is_monotonic_increasing
    assert (sharded_pdf.slot == sharded_pdf.groupby("shard").cumcount()).all()
    cum_weights = sharded_pdf.groupby("shard").weight.sum().cumsum()
    target_weight = sharded_pdf.weight.sum() / 12
    assert all(
        abs(cum_weights[i] - (i + 1) * target_weight) <= 0.005 * target_weight
        for i in range(12)
    )


def test_small_groups_are_colocated_regardless_of_input_partitioning(spark, tmp_path):
    rows = [(id, id // 3, 1) for id in range(1500)] + [(-1, 250, 6)]
    sharded_df = shard(make_df(spark, rows, RECORDS_SCHEMA), 7)
    assert sharded_df.select("rank", "shard").distinct().count() == 500
    assert row_counts(sharded_df) == row_counts(
        shard(make_df(spark, rows[::-1], RECORDS_SCHEMA).repartition(3), 7)
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=3").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots and slots == list(range(len(slots)))


def test_shuffle_slots_separates_duplicate_rows_within_shard(spark):
    rows = [(id, id, 1) for id in range(1000)] * 3
    sharded_df = shard(make_df(spark, rows, RECORDS_SCHEMA), 2, shuffle_slots=True)
    sharded_pdf = sharded_df.toPandas().sort_values(["shard", "slot"])

    assert sorted(sharded_pdf.doc_id) == sorted(id for id, _, _ in rows)
    assert (sharded_pdf.slot == sharded_pdf.groupby("shard").cumcount()).all()
    assert sharded_pdf.sort_values("rank").shard.is_monotonic_increasing
    assert (sharded_pdf.doc_id.diff() == 0).mean() < 0.05


def test_handles_nulls_oversized_records_and_conflicting_columns(spark):
    rows = [(1, None, None), (2, -5, 0), (None, 3, 10**12)]
    records_df = with_conflicting_columns(
        make_df(spark, rows, RECORDS_SCHEMA), "size", "shard", "slot"
    )
    sharded_df = shard(records_df, 4)
    assert sharded_df.columns == records_df.columns
    assert row_counts(sharded_df.select("doc_id", "size", "shard", "slot")) == {
        (2, "extra", 0, 0): 1,
        (1, "extra", 0, 1): 1,
        (None, "extra", 2, 0): 1,
    }


def test_empty_input_returns_no_shards(spark):
    assert shard(make_df(spark, [], RECORDS_SCHEMA), 3).collect() == []
