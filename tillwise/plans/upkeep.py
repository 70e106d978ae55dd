"""Incremental jobs that apply late-arriving and corrected records to stored tables."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import MONTH
from tillwise.operators.incremental import append_missing, refresh_months, upsert
from tillwise.operators.seller_records import parse_records
from tillwise.operators.summaries import HEADLINE_INPUTS, headline
from tillwise.plans.shop import Shop
from tillwise.sources.sinks import UpdatableTable
from tillwise.sources.tables import read_all_columns
from tillwise.workspace import new_scratch_folder


def merge_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Upsert a batch of seller records into the ``orders`` table and return the updated table.

    Keeps the highest revision of each order. Records with a null order ID go to ``rejects``.
    Batches may arrive in any order and are safe to reprocess, even after an interrupted run.
    """
    spark = records.sparkSession
    has_order_id = F.col("order_id").isNotNull()
    append_missing(records.filter(~has_order_id), f"{output_dir}/rejects", "extract_id")

    columns = "order_id", "extract_id", "revision", "order_date", "amount"
    order_year = F.year("order_date").alias("order_year")
    updates = parse_records(records.filter(has_order_id)).select(*columns, order_year)
    orders = UpdatableTable(spark, f"{output_dir}/orders", updates.schema, "order_year")
    upsert(orders, updates, ["order_id"], ["revision", "extract_id"])
    return orders.read()


def merge_order_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2023, 11, 15, tzinfo=UTC),
) -> DataFrame:
    """Run an initial load of the seller feed, then upsert all later records.

    Returns the ``orders`` table with the latest revision of each order; see ``merge_records``.
    """
    output_dir = output_dir or new_scratch_folder(spark, "orders")
    records = read_all_columns(spark, data_dir, "order_extracts")
    is_initial_load = F.col("received_at") < first_load_before
    merge_records(records.filter(is_initial_load), output_dir)
    return merge_records(records.filter(~is_initial_load), output_dir)


def refresh_summary(
    shop: Shop, output_dir: str, loaded_before: datetime | None = None
) -> DataFrame:
    """Incrementally refresh the monthly category summary from the order lines loaded so far."""

    def summarize(lines: DataFrame) -> DataFrame:
        month = MONTH.start("order_date")
        sales = replace(shop, lines=lines).sales(
            "category", *HEADLINE_INPUTS, period=month
        )
        return headline(sales, ["period", "category"], ids_like=lines)

    return refresh_months(shop.lines, summarize, output_dir, loaded_before)


def refresh_monthly_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2024, 11, 5, tzinfo=UTC),
) -> DataFrame:
    """Write an initial monthly summary, then rewrite only the months affected by later loads.

    Returns the ``summary`` table by month and category; ``was_refreshed`` flags the rewritten
    months.
    """
    output_dir = output_dir or new_scratch_folder(spark, "monthly-sales")
    shop = Shop.open(spark, data_dir)
    refresh_summary(shop, output_dir, first_load_before)
    return refresh_summary(shop, output_dir)
