"""Jobs that incrementally update the streaming tables from the stored shop tables.

Rows are replayed into landing folders in arrival order. After each delivery the streaming job
resumes from its checkpoint, processes the backlog in micro-batches of up to ``files_per_batch``
files, and stops. The first run into an output folder is a backfill; later runs process only new
rows.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.plans.shop import CATEGORY, Shop
from tillwise.sources.feeds import Feed, replay
from tillwise.sources.sinks import FILE_BYTES, UpdatableTable
from tillwise.sources.tables import read_all_columns
from tillwise.streaming.curation import RecordCuration
from tillwise.streaming.daily_sales import DAILY_MERGES, DailyTotals, SalesAlerts
from tillwise.streaming.line_archive import LineArchive
from tillwise.streaming.matching import OrderMatching
from tillwise.workspace import new_scratch_folder

DELIVERIES = 3
FILES_PER_BATCH = 1000


def daily_summary(data_dir: str, by: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that aggregates a micro-batch of order lines by day and group.

    Dimension attributes are looked up from the tables in ``data_dir``.
    """

    def aggregate_batch(lines: DataFrame) -> DataFrame:
        shop = Shop(data_dir, lines, is_batch=True)
        return shop.totals(
            ["order_date", *by], DAILY_MERGES, last_loaded_at=F.col("loaded_at")
        )

    return aggregate_batch


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by: Sequence[str] = CATEGORY,
    deliveries: int = DELIVERIES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain daily totals from streamed order lines, with no cutoff for late-arriving data.

    Returns the stored ``totals``: one row per order date and group.
    """
    output_dir = output_dir or new_scratch_folder(spark, "daily-sales")
    history = _read_feed_history(
        spark, data_dir, output_dir, ["order_lines"], files_per_batch
    )
    for (lines,) in replay(history, "loaded_at", deliveries):
        job = DailyTotals(lines.stream(), daily_summary(data_dir, by), by, output_dir)
        job.start().awaitTermination()
    return job.stored()


def stream_sales_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    by: Sequence[str] = CATEGORY,
    deliveries: int = DELIVERIES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert on daily sales anomalies as lines arrive, retracting alerts invalidated by late data.

    Returns the stored ``alerts``: the days more than three standard deviations from the mean of the
    preceding four weeks.
    """
    output_dir = output_dir or new_scratch_folder(spark, "sales-alerts")
    history = _read_feed_history(
        spark, data_dir, output_dir, ["order_lines"], files_per_batch
    )
    for (lines,) in replay(history, "loaded_at", deliveries):
        job = SalesAlerts(lines.stream(), daily_summary(data_dir, by), by, output_dir)
        job.start().awaitTermination()
    return job.stored()


def stream_curate_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate streamed seller records and store each exactly once as curated or quarantined.

    Returns the stored records with their ``failed_rules`` and ``destination``. All revisions of an
    order are kept.
    """
    output_dir = output_dir or new_scratch_folder(spark, "curation")
    history = _read_feed_history(
        spark, data_dir, output_dir, ["order_extracts"], files_per_batch
    )
    for (records,) in replay(history, "received_at", deliveries):
        job = RecordCuration(records.stream(), output_dir)
        job.start().awaitTermination()
    return job.stored()


def stream_match_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Left join each streamed order line to its header if loaded within a day of the line.

    Returns the stored ``matches``: one row per line. Unmatched lines indicate headers that the
    checkout lost or delayed. The join needs time-ordered input, so each delivery is one
    micro-batch.
    """
    output_dir = output_dir or new_scratch_folder(spark, "order-matching")
    history = _read_feed_history(
        spark, data_dir, output_dir, ["order_lines", "order_headers"]
    )
    for lines, headers in replay(history, "loaded_at", deliveries):
        job = OrderMatching(lines.stream(), headers.stream(), output_dir)
        job.start().awaitTermination()
    job.close()
    return job.stored()


def compact_stream_output(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = datetime(2024, 7, 1, tzinfo=UTC),
    deliveries: int = DELIVERIES,
    files_per_batch: int = FILES_PER_BATCH,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Archive an initial load of order lines and then the rest, compacting small files after each.

    Returns the stored ``lines``. ``files_before`` and ``files_after`` count the files in a line's
    year partition before and after the last compaction, which skips partitions without small files.
    """
    output_dir = output_dir or new_scratch_folder(spark, "line-archive")
    history = _read_feed_history(
        spark, data_dir, output_dir, ["order_lines"], files_per_batch
    )
    for load_filter in (F.col("loaded_at") < first_load_before, F.lit(True)):
        filtered_history = {
            feed: df.filter(load_filter) for feed, df in history.items()
        }
        for (lines,) in replay(filtered_history, "loaded_at", deliveries):
            job = LineArchive(lines.stream(), output_dir, file_bytes)
            job.start().awaitTermination()
        files_before = _files_in_year(job.table)
        job.table.compact()
    file_counts = {
        "files_before": files_before,
        "files_after": _files_in_year(job.table),
    }
    return job.table.read().withColumns(file_counts)


def _files_in_year(table: UpdatableTable) -> Column:
    cases = [
        (F.col("order_year") == int(y), len(sizes))
        for y, sizes in table.file_sizes().items()
    ]
    return F.coalesce(*[F.when(*case) for case in cases], F.lit(0)).cast("bigint")


def _read_feed_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    tables: Sequence[str],
    files_per_batch: int | None = None,
) -> dict[Feed, DataFrame]:
    feeds = [
        Feed(spark, name, f"{output_dir}/landing/{name}", files_per_batch)
        for name in tables
    ]
    return {feed: read_all_columns(spark, data_dir, feed.table) for feed in feeds}
