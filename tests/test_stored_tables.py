"""Writes must be idempotent: reruns, even after a crash, must not lose or duplicate rows."""

import os
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.helpers import assert_matches_sql, row_counts
from tests.shops import line
from tillwise import workspace
from tillwise.operators import incremental
from tillwise.plans import (
    customers,
    forecasts,
    ingestion,
    summaries,
    trends,
    upkeep,
    upkeep_sql,
)
from tillwise.plans.shop import Shop
from tillwise.sources import sinks
from tillwise.sources.tables import MissingColumnsError, read_table

TABLE_SCHEMA = "id int, version int, year int"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def table(spark, tmp_path):
    return sinks.UpdatableTable(
        spark, str(tmp_path / "table"), StructType.fromDDL(TABLE_SCHEMA), "year"
    )


def upsert(table, *rows):
    incremental.upsert(
        table, table.spark.createDataFrame(rows, TABLE_SCHEMA), ["id"], ["version"]
    )


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_upsert_removes_stale_row_when_key_changes_partition(spark, table):
    upsert(table, (1, 1, 2020), (2, 1, None), (3, 5, 2021))
    upsert(table, (1, 2, 2021), (2, 2, 2022), (3, 4, 2019))
    expected = [(1, 2, 2021), (2, 2, 2022), (3, 5, 2021)]
    assert row_counts(spark.read.parquet(table.path)) == Counter(expected)


def test_upsert_skips_unaffected_partitions_and_removes_staging_files(table, tmp_path):
    upsert(table, (1, 1, 2020), (2, 1, 2021))
    files_before = list_parquet_files(tmp_path / "table/year=2020")
    upsert(table, (2, 2, 2021))
    assert list_parquet_files(tmp_path / "table/year=2020") == files_before
    assert not list_parquet_files(tmp_path / "table/_rewrites")


def test_next_writer_completes_interrupted_commit(table, monkeypatch):
    def clear_partition_and_crash(df, path, partition_by):
        sinks.write_table(df.drop("year").limit(0), f"{path}/year=2020")
        raise SimulatedCrash

    upsert(table, (1, 1, 2020), (2, 1, 2020))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(sinks, "replace_partitions", clear_partition_and_crash)
        upsert(table, (2, 2, 2021))
    upsert(table, (3, 1, 2020))
    upsert(table, (2, 2, 2021))
    assert row_counts(table.read()) == Counter(
        [(1, 1, 2020), (2, 2, 2021), (3, 1, 2020)]
    )
    assert not list_parquet_files(Path(table.path, "_rewrites"))


def test_file_count_depends_on_partition_size_not_task_count(spark, tmp_path):
    df = spark.range(800, numPartitions=8).withColumn("year", F.col("id") % 3)
    sinks.write_curated(df, str(tmp_path), ["year"])
    assert len(list_parquet_files(tmp_path)) == 3


def test_refresh_ingests_remaining_rows_of_partial_load(spark, shop_of, tmp_path):
    lines = [
        line(n, date(2024, 1, 1), gross=Decimal(gross))
        for n, gross in enumerate([10, 5])
    ]
    for num_lines, revenue in ((1, 10), (2, 15)):
        shop = Shop.open(spark, shop_of(order_lines=lines[:num_lines]))
        assert row_counts(upkeep.refresh_summary(shop, tmp_path).select("revenue")) == {
            (revenue,): 1
        }


def test_merged_orders_are_independent_of_batching(spark, odd_shop, tmp_path):
    records = read_table(spark, odd_shop, "order_extracts")
    for remainder in (2, 0, 1, 0):
        merged = upkeep.merge_records(
            records.filter(F.col("extract_id") % 3 == remainder), tmp_path
        )
    assert_matches_sql(merged, odd_shop, upkeep_sql.MERGED_ORDERS)
    rejects = spark.read.parquet(f"{tmp_path}/rejects")
    assert row_counts(rejects) == row_counts(
        records.filter(F.col("order_id").isNull()).distinct()
    )


def test_interrupted_refresh_reprocesses_only_affected_months(
    spark, odd_shop, tmp_path, monkeypatch
):
    def write_partially_and_crash(summary, path, partition_by):
        sinks.write_curated(summary.filter(F.month("period") < 6), path, partition_by)
        raise SimulatedCrash

    shop = Shop.open(spark, odd_shop)
    upkeep.refresh_summary(shop, tmp_path, datetime(2024, 11, 5, tzinfo=UTC))
    unaffected_files = list_parquet_files(tmp_path / "summary/period=2020-01-01")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(incremental, "replace_partitions", write_partially_and_crash)
        upkeep.refresh_summary(shop, tmp_path)
    upkeep.refresh_summary(shop, tmp_path)
    current_files = list_parquet_files(tmp_path / "summary")
    rerun_df = upkeep.refresh_summary(shop, tmp_path)
    assert_matches_sql(rerun_df, odd_shop, upkeep_sql.REFRESHED_MONTHS)
    assert unaffected_files and unaffected_files < current_files == list_parquet_files(
        tmp_path / "summary"
    )


@pytest.mark.parametrize(
    "job",
    [
        ingestion.build_sales_fact,
        summaries.dashboard_tables,
        customers.customer_insights,
    ],
)
def test_rerun_is_idempotent(spark, young_shop, tmp_path, job):
    assert row_counts(job(spark, young_shop, tmp_path)) == row_counts(
        job(spark, young_shop, tmp_path)
    )


def test_sales_fact_preserves_partitions_absent_from_rerun(
    spark, odd_shop, young_shop, tmp_path
):
    is_rerun_year = F.col("order_year").isin(2023, 2024)
    preserved_rows = row_counts(
        ingestion.build_sales_fact(spark, odd_shop, tmp_path).filter(~is_rerun_year)
    )
    combined_df = ingestion.build_sales_fact(spark, young_shop, tmp_path)
    assert row_counts(combined_df) == preserved_rows + row_counts(
        ingestion.build_sales_fact(spark, young_shop)
    )


def test_preprocessing_routes_rows_to_curated_rejects_or_quarantine(
    spark, odd_shop, tmp_path
):
    for _ in range(2):
        df = ingestion.preprocess_extracts(spark, odd_shop, tmp_path)
    curated, rejects, quarantine = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("curated", "rejects", "quarantine")
    )
    value_cols = df.columns[:6]
    assert row_counts(curated.select(value_cols)) == row_counts(
        df.filter("is_valid").select(value_cols)
    )
    assert row_counts(rejects.select(value_cols)) == row_counts(
        df.filter("NOT is_valid").select(value_cols)
    )
    assert rejects.filter(F.size("failed_rules") == 0).isEmpty()
    raw = ingestion.read_raw_csv(spark, odd_shop)
    malformed = raw.select("file_name", "corrupt_record").dropna()
    assert row_counts(quarantine.select("file_name", "corrupt_record")) == row_counts(
        malformed
    )
    assert (tmp_path / "curated/order_year=2020").is_dir()


def test_forecast_overwrites_only_its_own_origin(spark, monthly_shop, tmp_path):
    for num_months in (40, 41, 41):
        shop = monthly_shop({"Avo": range(num_months)})
        latest = forecasts.forecast_sales(
            spark, shop, tmp_path, keys=["category"], horizon=2
        )
    assert sorted(row.yhat for row in latest.collect()) == pytest.approx([41, 42])
    assert spark.read.parquet(f"{tmp_path}/forecasts").count() == 2 * 2
    assert spark.read.parquet(f"{tmp_path}/scores").count() == 2 * 3


@pytest.mark.parametrize(
    "job, name, missing",
    [
        (ingestion.build_sales_fact, "states", "region_name"),
        (summaries.dashboard_tables, "order_lines", "quantity"),
        (customers.customer_insights, "customer_accounts", "segment"),
        (forecasts.forecast_sales, "products", "brand"),
        (forecasts.forecast_sales, "order_lines", "order_date"),
    ],
)
def test_missing_column_fails_before_any_write(
    spark, shop_of, tmp_path, job, name, missing
):
    shop = shop_of()
    path = f"{shop}/{name}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(missing), path)
    with pytest.raises(
        MissingColumnsError, match=f"{name} lacks the columns {missing}"
    ):
        job(spark, shop, tmp_path)
    assert not any(tmp_path.iterdir())


def test_job_does_not_require_unused_columns(spark, shop_of):
    shop = shop_of()
    path = f"{shop}/products.parquet"
    pq.write_table(pq.read_table(path, columns=["category", "product_id"]), path)
    assert trends.category_growth_report(spark, shop).count() == 0


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with workspace.staged(spark.range(3)) as staged_df:
        path, *_ = (uri.removeprefix("file://") for uri in staged_df.inputFiles())
        assert staged_df.count() == 3
        assert path.startswith(workspace.shared_folder(spark).removeprefix("file:"))
    assert not os.path.exists(path)
