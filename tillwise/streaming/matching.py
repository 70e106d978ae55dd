"""Join a stream of order lines to a stream of order headers."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.functions.measures import revenue
from tillwise.operators.joins import lookup
from tillwise.sources import folders
from tillwise.sources.sinks import read_stored, write_table
from tillwise.streaming.runner import start_job
from tillwise.workspace import staged

_RESULT_FIELDS = (
    "order_id bigint, product_id bigint, loaded_at timestamp, revenue decimal(38,4), "
    "is_matched boolean, sales_channel string, wait_seconds bigint"
)
_BATCH_MARKER_PREFIX = "_batch-"
_MICROSECOND = timedelta(microseconds=1)


@dataclass(frozen=True)
class OrderMatching:
    """Writes each line once, with its header if they were loaded at most ``patience`` apart.

    Both streams must arrive in ``loaded_at`` order but can advance independently. The state kept
    between batches holds only pending lines and headers that could still match a line.

    A watermarked stream-stream join would send all lines of a skewed order to one task, silently
    drop out-of-order lines, and never emit the lines still pending when the streams end.
    Joining per micro-batch avoids these problems.
    """

    lines: DataFrame
    headers: DataFrame
    folder: str
    patience: timedelta = timedelta(hours=24)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that appends the lines finalized by each batch."""
        return start_job(self._arrivals(), self._store, self.folder, trigger_interval)

    def close(self) -> None:
        """Flush pending lines as unmatched. Call this only after the job has stopped.

        They are written to the next batch's partition, so resuming the streams overwrites them.
        """
        spark = self.lines.sparkSession
        batch_ids = [
            folders.get_max_marker(spark, self._carry(slot), _BATCH_MARKER_PREFIX)
            for slot in (0, 1)
        ]
        last_batch_id = max(
            (batch_id for batch_id in batch_ids if batch_id is not None), default=None
        )
        if last_batch_id is not None:
            state = read_stored(
                spark, self._carry(last_batch_id), self._arrivals().schema
            )
            self._append(self._match(state), last_batch_id + 1)

    def stored(self) -> DataFrame:
        """Return one row per finalized line. ``wait_seconds`` is negative if the header came first."""
        schema = StructType.fromDDL(_RESULT_FIELDS)
        return read_stored(self.lines.sparkSession, f"{self.folder}/matches", schema)

    def _arrivals(self) -> DataFrame:
        lines = self.lines.select(
            "order_id", "product_id", "loaded_at", revenue().alias("revenue")
        )
        headers = self.headers.select("order_id", "loaded_at", "sales_channel")
        return lines.withColumn("is_line", F.lit(True)).unionByName(
            headers.withColumn("is_line", F.lit(False)), allowMissingColumns=True
        )

    def _carry(self, batch_id: int) -> str:
        """Return the batch's state folder. Two alternate, so a replay finds its input intact."""
        return f"{self.folder}/carried/{batch_id % 2}"

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state = read_stored(spark, self._carry(batch_id - 1), batch_df.schema)
        with staged(batch_df.union(state)) as rows:
            finalized, next_state = self._settle(rows)
            self._append(finalized, batch_id)
            write_table(next_state, self._carry(batch_id))
        folders.write_marker(
            spark, f"{self._carry(batch_id)}/{_BATCH_MARKER_PREFIX}{batch_id}"
        )

    def _settle(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the finalized lines and the next state: lines and headers that may still match."""
        is_line = F.col("is_line")
        is_matched = F.col("is_matched")
        loaded_micros = F.unix_micros("loaded_at")
        max_ts_exprs = [
            F.max(F.when(side, loaded_micros)) for side in (is_line, ~is_line)
        ]
        max_line_ts, max_header_ts = rows.agg(*max_ts_exprs).first()

        def is_recent(max_ts: int | None, lookback: timedelta) -> Column:
            return (
                F.lit(True)
                if max_ts is None
                else loaded_micros >= max_ts - lookback // _MICROSECOND
            )

        is_unexpired = is_recent(max_header_ts, self.patience)
        finalized = self._match(rows).filter(is_matched | ~is_unexpired)
        # An unexpired line can only match a header within twice the join window of the latest one.
        is_candidate = is_recent(max_header_ts, 2 * self.patience)
        recent = self._match(
            rows.filter((is_line & is_unexpired) | (~is_line & is_candidate))
        )
        pending_lines = recent.filter(~is_matched).withColumn("is_line", F.lit(True))
        retained_headers = rows.filter(~is_line & is_recent(max_line_ts, self.patience))
        return finalized, retained_headers.union(pending_lines.select(*rows.columns))

    def _match(self, rows: DataFrame) -> DataFrame:
        lines = rows.filter("is_line").select(
            "order_id", "product_id", "loaded_at", "revenue"
        )
        headers = rows.filter(~F.col("is_line")).select(
            "order_id",
            "sales_channel",
            F.unix_micros("loaded_at").alias("header_micros"),
        )
        wait_micros = F.col("header_micros") - F.unix_micros("loaded_at")
        in_window = F.abs(wait_micros) <= self.patience // _MICROSECOND
        return lookup(lines, headers, ["order_id"]).select(
            *lines.columns,
            in_window.eqNullSafe(True).alias("is_matched"),
            F.when(in_window, F.col("sales_channel")).alias("sales_channel"),
            F.when(in_window, (wait_micros / 1_000_000).cast("bigint")).alias(
                "wait_seconds"
            ),
        )

    def _append(self, results: DataFrame, batch_id: int) -> None:
        write_table(results, f"{self.folder}/matches/batch={batch_id}")
