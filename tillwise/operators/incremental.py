"""Idempotent incremental table updates that write only the affected partitions."""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillwise.functions.calendar import MONTH
from tillwise.operators.cleaning import deduplicate
from tillwise.operators.joins import Merge, aggregate, join_groups
from tillwise.sources.sinks import UpdatableTable, read_stored, replace_partitions
from tillwise.workspace import staged

_log = logging.getLogger(__name__)

# High watermark: the timestamp of the latest load seen by a run, and its line count at that time.
_PROGRESS_SCHEMA = StructType(
    [StructField(name, LongType()) for name in ("load_micros", "load_lines")]
)


def upsert(
    table: UpdatableTable,
    changes: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
) -> None:
    """Upsert rows into a table, keeping the latest row per key according to ``newest_by``.

    The latest row is kept whether stored or incoming, so batches can be replayed or arrive out of
    order. A key may move to another partition. Only partitions with changed keys are rewritten.
    """
    table.recover()
    with staged(changes) as incoming:
        affected_rows = incoming
        if table.partition_by not in keys:
            changed_keys = incoming.select(*keys).distinct()
            matched_rows = join_groups(table.read(), changed_keys, keys, "left_semi")
            affected_rows = incoming.unionByName(matched_rows)
        partitions = [
            value
            for (value,) in affected_rows.select(table.partition_by)
            .distinct()
            .collect()
        ]
        if partitions:
            merged = deduplicate(
                table.read(partitions).unionByName(incoming), keys, newest_by
            )
            table.rewrite(partitions, merged)


def merge_aggregates(
    table: UpdatableTable,
    changes: DataFrame,
    keys: Sequence[str],
    merge_aggs: Mapping[str, Merge],
    batch: int,
) -> None:
    """Idempotently merge a batch's partial aggregates into the stored aggregates for each key.

    The ``batch`` column holds the last batch that updated each row. Rewrites are atomic, so a row
    from this or a later batch means this batch was fully applied. ``changes`` is read twice.
    """
    table.recover()
    partitions = [
        value for (value,) in changes.select(table.partition_by).distinct().collect()
    ]
    existing = table.read(partitions)
    if partitions and existing.filter(F.col("batch") >= batch).isEmpty():
        combined = existing.unionByName(
            changes.withColumn("batch", F.lit(batch).cast("bigint"))
        )
        merged = aggregate(
            combined, [table.partition_by, *keys], {**merge_aggs, "batch": F.max}
        )
        table.rewrite(partitions, merged)


def append_missing(rows: DataFrame, path: str, key: str) -> None:
    """Idempotently append one row for each ``key`` that is not already in the table."""
    existing = read_stored(rows.sparkSession, path, rows.schema)
    rows.dropDuplicates([key]).join(existing, key, "left_anti").write.mode(
        "append"
    ).parquet(path)


def refresh_months(
    lines: DataFrame,
    summarize: Callable[[DataFrame], DataFrame],
    output_dir: str,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh a stored monthly summary of order lines and return it.

    ``summarize`` aggregates lines into rows with a ``period``. Months with new lines since the last
    run are fully recomputed, because distinct counts are not additive, and flagged with
    ``was_refreshed``. The watermark is written last, so an interrupted run can be safely retried.
    All lines in a load share the same ``loaded_at`` and a run may see only a partial load, so the
    latest load is reprocessed whenever its line count increases.
    """
    spark = lines.sparkSession
    progress_path = f"{output_dir}/progress"
    loaded_at = F.col("loaded_at")
    month = MONTH.start("order_date")
    progress = read_stored(spark, progress_path, _PROGRESS_SCHEMA)
    prior_run_count, watermark = progress.agg(
        F.count("*"), F.max(F.struct(*_PROGRESS_SCHEMA.names))
    ).first()

    incoming = (
        lines if loaded_before is None else lines.filter(loaded_at < loaded_before)
    )
    load = F.struct(*_PROGRESS_SCHEMA.names)
    is_new = F.lit(True)
    if watermark is not None and watermark.load_micros is not None:
        incoming = incoming.filter(
            loaded_at >= F.timestamp_micros(F.lit(watermark.load_micros))
        )
        is_new = (load.load_micros > watermark.load_micros) | (
            load.load_lines > watermark.load_lines
        )
    load_micros = F.unix_micros(loaded_at).alias("load_micros")
    line_counts = incoming.groupBy(load_micros, month.alias("month")).count()
    loads = line_counts.withColumn(
        "load_lines", F.sum("count").over(Window.partitionBy("load_micros"))
    )
    months, new_watermark = (
        loads.filter(is_new).agg(F.collect_set("month"), F.max(load)).first()
    )
    _log.info("summarizing %d months for %s", len(months), output_dir)
    latest_micros, latest_line_count = (
        F.lit(value).cast("bigint") for value in new_watermark or (None, None)
    )

    # The date range is redundant with the month list, but it can be pushed down to skip files.
    start_date = F.lit(min(months, default=None))
    end_date = F.last_day(F.lit(max(months, default=None)))
    in_months = F.col("order_date").between(start_date, end_date) & month.isin(months)
    summary = summarize(
        lines.filter(in_months & (loaded_at <= F.timestamp_micros(latest_micros)))
    )
    flagged = summary.withColumn("was_refreshed", F.lit(prior_run_count > 0))
    repartitioned = flagged.repartition(
        spark.sparkContext.defaultParallelism, "period"
    )  # One file per period.
    replace_partitions(repartitioned, f"{output_dir}/summary", ["period"])
    progress_record = (
        spark.range(1, numPartitions=1)
        .select(latest_micros, latest_line_count)
        .toDF(*_PROGRESS_SCHEMA.names)
    )
    progress_record.write.mode("append").parquet(progress_path)
    return read_stored(spark, f"{output_dir}/summary", flagged.schema)
