"""Jobs that ingest raw records and write them to curated tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.functions.measures import revenue
from tillwise.operators.seller_records import (
    TRADING_YEARS,
    fill_and_validate,
    parse_latest_records,
)
from tillwise.plans.shop import Shop
from tillwise.sources import sinks, uploads
from tillwise.sources.tables import read_all_columns, read_table
from tillwise.workspace import new_scratch_folder, stage

SALES_FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "ship_date",
    "sales_channel",
    "category",
    "brand",
    "segment",
    "state_name",
    "region_name",
    "quantity",
    "gross",
    "discount",
    "revenue",
    "order_year",
)


def read_checked_table(
    spark: SparkSession, data_dir: str, name: str = "order_lines"
) -> DataFrame:
    """Read a shop table, validating that it has every column in its declared schema."""
    return read_all_columns(spark, data_dir, name)


def read_raw_csv(
    spark: SparkSession, data_dir: str, uploads_dir: str | None = None
) -> DataFrame:
    """Read seller CSV files as string columns, keeping malformed lines in ``corrupt_record``.

    Reads from ``uploads_dir`` if given; otherwise exports and reads the ``csv_lines`` archive.
    """
    if uploads_dir is not None:
        return uploads.read_uploads(spark, uploads_dir)
    export_dir = new_scratch_folder(spark, "uploads")
    uploads.export_archive(read_all_columns(spark, data_dir, "csv_lines"), export_dir)
    return uploads.read_export(spark, export_dir)


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the seller feed and the well-formed CSV records of all layouts by column name.

    Returns one table of raw strings for querying across sources. ``extract_kind`` identifies each
    row's source, and columns missing from that source are null.
    """
    archive = uploads.parse_archive(read_all_columns(spark, data_dir, "csv_lines"))
    kind = F.concat(F.lit("csv_"), F.col("layout").cast("string")).alias("extract_kind")
    csv_records = archive.filter(F.col(uploads.CORRUPT_RECORD_COLUMN).isNull()).select(
        kind, *uploads.FIELDS
    )
    feed = read_table(
        spark, data_dir, "order_extracts", [*uploads.FIELDS, "received_at"]
    ).select(
        F.lit("feed").alias("extract_kind"),
        *[F.col(name).cast("string") for name in uploads.FIELDS],
        "received_at",
    )
    return union_by_name([csv_records, feed])


def preprocess_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    uploads_dir: str | None = None,
    years: tuple[int, int] = TRADING_YEARS,
) -> DataFrame:
    """Transform seller CSV files into curated orders and return all cleaned rows, valid or not.

    Writes malformed lines to ``quarantine``, rows that fail validation to ``rejects`` and the rest
    to ``curated``, where a rerun overwrites only the order year partitions present in its data.
    """
    output_dir = output_dir or new_scratch_folder(spark, "preprocessed")
    aliases = read_all_columns(spark, data_dir, "label_aliases")
    raw = read_raw_csv(spark, data_dir, uploads_dir)
    is_corrupt = F.col(uploads.CORRUPT_RECORD_COLUMN).isNotNull()
    # Malformed lines have no order id and bypass deduplication, so each file is parsed only once.
    file_name = F.when(is_corrupt, F.col("file_name")).alias("file_name")
    parsed = stage(
        parse_latest_records(raw, aliases, file_name, uploads.CORRUPT_RECORD_COLUMN)
    )
    malformed = parsed.filter(is_corrupt).select(
        "file_name", uploads.CORRUPT_RECORD_COLUMN
    )
    records = stage(
        fill_and_validate(parsed.filter(~is_corrupt).drop(*malformed.columns), years)
    )

    sinks.write_table(malformed, f"{output_dir}/quarantine")
    sinks.write_table(
        records.filter(~F.col("is_valid")).drop("is_valid"), f"{output_dir}/rejects"
    )
    valid = records.filter("is_valid").drop("is_valid", "failed_rules")
    curated = valid.withColumn("order_year", F.year("order_date"))
    sinks.write_curated(curated, f"{output_dir}/curated", ["order_year"])
    return records


def build_sales_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``sales_fact``: order lines that have a header, with product and customer attributes.

    The table is partitioned by order year, and a rerun overwrites only the partitions in its data.
    """
    output_dir = output_dir or new_scratch_folder(spark, "sales-fact")
    fact = Shop.open(spark, data_dir).confirmed().sales(*SALES_FACT_COLUMNS)
    sinks.write_curated(fact, f"{output_dir}/sales_fact", ["order_year"])
    return sinks.read_stored(spark, f"{output_dir}/sales_fact", fact.schema)


def write_curated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2024, 1, 4, tzinfo=UTC),
    rerun_from_year: int = 2024,
) -> DataFrame:
    """Load order lines partitioned by year, overwrite the recent years, and summarize the table.

    Each row records the ``run_no`` that wrote it, which shows that older partitions are unchanged.
    """
    path = f"{output_dir or new_scratch_folder(spark, 'curated')}/order_lines"
    derived_columns = {"revenue": revenue(), "order_year": F.year("order_date")}
    lines = read_all_columns(spark, data_dir, "order_lines").withColumns(
        derived_columns
    )
    is_recent = F.col("order_date") >= date(rerun_from_year, 1, 1)
    for run_no, batch_filter in enumerate(
        [F.col("loaded_at") < first_load_before, is_recent], 1
    ):
        batch = lines.filter(batch_filter).withColumn("run_no", F.lit(run_no))
        sinks.write_curated(batch, path, ["order_year"])
    return (
        sinks.read_stored(spark, path, batch.schema)
        .groupBy("order_year", "run_no")
        .agg(F.count("*").alias("lines"), F.sum("revenue").alias("revenue"))
    )
