"""Compacting streaming output must not lose or duplicate rows, wherever it is interrupted."""

import time
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import row_counts
from tillwise.plans import streams
from tillwise.sources import folders, sinks
from tillwise.sources.tables import read_table


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_range_df(spark, start, num_rows):
    noise = F.sha2(F.col("id").cast("string"), 256).alias("noise")
    return spark.range(start, start + num_rows).select(
        "id", noise, (F.col("id") % 2).alias("year")
    )


@pytest.fixture
def table(spark, tmp_path):
    return sinks.UpdatableTable(
        spark, str(tmp_path), make_range_df(spark, 0, 0).schema, "year", 40_000
    )


def test_compaction_preserves_rows_and_writes_one_file_per_year(
    spark, young_shop, tmp_path
):
    split_time = datetime(2024, 2, 1, tzinfo=UTC)
    compacted_df = streams.compact_stream_output(
        spark, young_shop, tmp_path, split_time, deliveries=2
    )
    lines_df = read_table(spark, young_shop, "order_lines")
    assert row_counts(compacted_df.select(*lines_df.columns)) == row_counts(lines_df)
    file_counts = set(
        row_counts(compacted_df.select("order_year", "files_before", "files_after"))
    )
    assert {(year, after) for year, _, after in file_counts} == {(2023, 1), (2024, 1)}
    assert max(before for _, before, _ in file_counts) > 1
    assert len(list(tmp_path.glob("lines/**/*.parquet"))) == 2


def test_compaction_approximates_target_file_size_and_is_idempotent(
    spark, table, tmp_path
):
    table.append(make_range_df(spark, 0, 3000), batch=0)
    for batch_id in (1, 2):
        table.append(
            make_range_df(spark, 3000 * batch_id, 100).filter("year = 0"), batch_id
        )
    unchanged_files = set(tmp_path.glob("year=1/*.parquet"))
    table.compact()
    assert all(20_000 < size < 60_000 for size in table.file_sizes()["0"])
    compacted_files = set(tmp_path.rglob("*.parquet"))
    table.compact()
    assert unchanged_files < compacted_files == set(tmp_path.rglob("*.parquet"))
    assert table.read().select("id").distinct().count() == table.read().count() == 3100


@pytest.mark.parametrize("step", ["staging", "publishing"])
def test_write_task_does_not_buffer_entire_partition(spark, tmp_path, step):
    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 30
        while not any(tmp_path.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are held back")
            time.sleep(0.05)

    df = spark.range(0, 100_000, 1, 1).withColumn("year", F.col("id") % 2)
    instrumented_df = df.mapInArrow(yield_then_wait_for_files, df.schema)
    table = sinks.UpdatableTable(spark, str(tmp_path), df.schema, "year")
    if step == "staging":
        table.rewrite([0, 1], instrumented_df)
    else:
        sinks.replace_partitions(instrumented_df, table.path, ["year"])
    assert row_counts(table.read().groupBy("year").count()) == {
        (0, 50_000): 1,
        (1, 50_000): 1,
    }
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_recovers_from_crashes_during_append_and_compaction(
    spark, table, tmp_path, monkeypatch
):
    def move_file_then_crash(*args):
        original_move(*args)
        raise SimulatedCrash

    def truncate_partition_then_crash(df, path, partition_by):
        sinks.write_table(df.drop("year").limit(0), f"{path}/year=0")
        raise SimulatedCrash

    original_move = folders.move
    table.append(make_range_df(spark, 0, 10), batch=0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "move", move_file_then_crash)
        table.append(make_range_df(spark, 10, 10), batch=1)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sinks, "replace_partitions", truncate_partition_then_crash)
        table.compact()
    table.compact()
    assert not list(tmp_path.glob("_rewrites/**/*.parquet"))
    for _ in range(2):
        table.append(make_range_df(spark, 10, 10), batch=1)
    assert row_counts(table.read()) == row_counts(make_range_df(spark, 0, 20))
