import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import assert_matches_sql, row_counts, get_executed_plan
from tests.shops import line
from tillwise.plans import streams, streams_sql
from tillwise.sources.feeds import Feed
from tillwise.sources.tables import SCHEMAS, read_table
from tillwise.streaming.curation import RecordCuration
from tillwise.streaming.daily_sales import DailyTotals, SalesAlerts
from tillwise.streaming.matching import OrderMatching

START = datetime(2024, 1, 1, tzinfo=UTC)


def deliver(feed, name, rows):
    feed.deliver(
        feed.spark.createDataFrame(rows, SCHEMAS[feed.table]).coalesce(1), name
    )


def make_alerts_job(feed, shop, output_dir):
    group_cols = ["category"]
    return SalesAlerts(
        feed.stream(), streams.daily_summary(shop, group_cols), group_cols, output_dir
    )


@pytest.mark.parametrize(
    "backfill, job_type, statement",
    [
        (streams.stream_daily_sales, DailyTotals, streams_sql.DAILY_TOTALS),
        (streams.stream_sales_alerts, SalesAlerts, streams_sql.SALES_ALERTS),
        (streams.stream_curate_extracts, RecordCuration, streams_sql.ROUTED_RECORDS),
        (streams.stream_match_orders, OrderMatching, streams_sql.MATCHED_LINES),
    ],
    ids=["totals", "alerts", "curation", "matching"],
)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, young_shop, tmp_path, monkeypatch, backfill, job_type, statement
):
    original_store = job_type._store

    def store_and_crash(job, batch_df, batch_id):
        original_store(job, batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(job_type, "_store", store_and_crash)
        backfill(spark, young_shop, tmp_path)
    assert_matches_sql(backfill(spark, young_shop, tmp_path), young_shop, statement)


def test_rerun_ingests_only_new_order_lines(spark, shop_of, tmp_path):
    lines = [line(n, date(2024, 1, 1 + n // 2), gross=Decimal(n)) for n in range(40)]
    late_line = line(
        99, date(2024, 1, 1), gross=Decimal(5), loaded_at=START + timedelta(days=90)
    )
    streams.stream_daily_sales(
        spark, shop_of(order_lines=lines[:20]), tmp_path, deliveries=1
    )
    updated_shop = shop_of(order_lines=[*lines, late_line])
    totals = streams.stream_daily_sales(spark, updated_shop, tmp_path, deliveries=2)
    assert_matches_sql(totals, updated_shop, streams_sql.DAILY_TOTALS)


@pytest.mark.parametrize(
    "backfill, statement",
    [
        (streams.stream_daily_sales, streams_sql.DAILY_TOTALS),
        (streams.stream_sales_alerts, streams_sql.SALES_ALERTS),
        (streams.stream_curate_extracts, streams_sql.ROUTED_RECORDS),
        (streams.stream_match_orders, streams_sql.MATCHED_LINES),
    ],
    ids=["totals", "alerts", "curation", "matching"],
)
def test_rerun_completes_partial_load(spark, shop_of, tmp_path, backfill, statement):
    loaded_at = START + timedelta(days=40)
    days = [*range(32), 30, 30]
    lines = [
        line(n, START.date() + timedelta(n), gross=Decimal(9), loaded_at=loaded_at)
        for n in days
    ]
    records = [
        {"extract_id": n, "order_id": n, "received_at": loaded_at} for n in range(4)
    ]
    headers = [
        {"order_id": n, "placed_at": loaded_at, "loaded_at": loaded_at}
        for n in range(4)
    ]
    tables = {"order_lines": lines, "order_extracts": records, "order_headers": headers}
    partial_shop = shop_of(**{name: rows[:-2] for name, rows in tables.items()})
    backfill(spark, partial_shop, tmp_path, deliveries=1)
    full_shop = shop_of(**tables)
    assert_matches_sql(
        backfill(spark, full_shop, tmp_path, deliveries=1), full_shop, statement
    )


def test_micro_batch_does_not_shuffle_large_catalog(
    spark, medium_shop, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "4k")
    lines = read_table(spark, medium_shop, "order_lines")
    batch_df = lines.filter(F.col("order_date") == date(2024, 3, 1))
    totals = streams.daily_summary(medium_shop, ["category"])(batch_df)
    assert sum(row.lines for row in totals.collect()) == batch_df.count() > 0
    assert not re.search(
        "SortMergeJoin|ShuffledHashJoin", get_executed_plan(totals, capsys)
    )


def test_alerts_are_independent_of_arrival_order(spark, young_shop, tmp_path):
    feed = Feed(spark, "order_lines", f"{tmp_path}/in", files_per_batch=1)
    lines = read_table(spark, young_shop, "order_lines")
    quarter = F.quarter("order_date")
    is_late = F.col("order_id") % 50 == 7
    for i, in_batch in enumerate([quarter == 2, quarter == 4, quarter.isin(1, 3)]):
        feed.deliver(lines.filter(in_batch & ~is_late).coalesce(1), str(i))
    feed.deliver(lines.filter(is_late).coalesce(1), "late")
    job = make_alerts_job(feed, young_shop, tmp_path)
    job.start().awaitTermination()
    assert_matches_sql(job.stored(), young_shop, streams_sql.SALES_ALERTS)


def test_curation_prunes_unaffected_id_range_partitions(spark, tmp_path):
    def run_batch(name, ids):
        deliver(feed, name, [{"extract_id": n, "received_at": START} for n in ids])
        job = RecordCuration(feed.stream(), tmp_path)
        job.start().awaitTermination()
        return row_counts(job.stored().select("extract_id"))

    feed = Feed(spark, "order_extracts", f"{tmp_path}/in")
    run_batch("first", [-1, 2**30, 2**40])
    (unaffected_file,) = tmp_path.glob("seen/id_range=16/*.parquet")
    unaffected_file.write_bytes(
        b"deliberately corrupted, so that reading it would fail"
    )
    assert run_batch("second", [-1, 2**40, 2**40 + 1]) == {
        (n,): 1 for n in (-1, 2**30, 2**40, 2**40 + 1)
    }


def test_curation_deduplicates_late_arriving_records(spark, odd_shop, tmp_path):
    feed = Feed(spark, "order_extracts", f"{tmp_path}/in", files_per_batch=1)
    records = read_table(spark, odd_shop, "order_extracts").coalesce(1)
    feed.deliver(records.filter(F.col("extract_id") >= 200), "newest first")
    feed.deliver(records.filter(F.col("extract_id") % 2 == 0), "half")
    feed.deliver(records, "all again")
    job = RecordCuration(feed.stream(), tmp_path)
    job.start().awaitTermination()
    assert_matches_sql(job.stored(), odd_shop, streams_sql.ROUTED_RECORDS)
    assert {"date_raw", "amount_raw"} < set(
        spark.read.parquet(f"{tmp_path}/quarantine").columns
    )
    assert (tmp_path / "curated/order_year=2020").is_dir()


def test_late_order_line_retracts_alert(spark, empty_shop, tmp_path):
    lines = [
        line(n, date(2024, 1, 1) + timedelta(n), gross=Decimal("0.1"))
        for n in range(32)
    ]
    feed = Feed(spark, "order_lines", f"{tmp_path}/in")
    deliver(feed, "on time", lines[:29] + lines[30:])
    job = make_alerts_job(feed, empty_shop, tmp_path)
    job.start().awaitTermination()
    assert row_counts(job.stored().select("order_date", "direction")) == {
        (date(2024, 1, 30), "low"): 1
    }

    previous_snapshot = job.stored()
    deliver(feed, "late", [lines[29]])
    job.start().awaitTermination()
    assert job.stored().isEmpty()
    assert previous_snapshot.count() == 1


def test_lines_and_headers_are_joined_across_batches(spark, tmp_path):
    def run_batch(name, lines, headers):
        for feed, arrivals in zip(feeds, (lines, headers)):
            rows = [
                {"order_id": n, "loaded_at": START + timedelta(hours=h)}
                for n, h in arrivals
            ]
            deliver(feed, name, rows)
        job = OrderMatching(*(feed.stream() for feed in feeds), tmp_path)
        job.start().awaitTermination()
        job.close()
        return row_counts(job.stored().select("order_id", F.col("wait_seconds") / 3600))

    feeds = [
        Feed(spark, name, f"{tmp_path}/{name}")
        for name in ("order_lines", "order_headers")
    ]
    assert run_batch("a", [(1, 0), (1, 0), (2, 0)], []) == {(1, None): 2, (2, None): 1}
    assert run_batch("b", [], [(1, 24), (2, 25), (3, 26), (9, 500)]) == {
        (1, 24): 2,
        (2, None): 1,
    }
    expected = [(1, 24), (1, 24), (2, None), (3, -24), (3, None), (4, None)]
    assert run_batch("c", [(3, 50), (3, 51), (4, 490)], []) == Counter(expected)
    assert row_counts(
        spark.read.parquet(f"{tmp_path}/carried/0").select("order_id")
    ) == {(4,): 1, (9,): 1}
