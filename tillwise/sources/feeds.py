"""Streaming sources backed by landing directories, with replay of historical tables."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.sources import folders
from tillwise.sources.tables import SCHEMAS

# Each completed delivery writes a marker: ``_supplied_<ID>_<arrival watermark in microseconds>``.
_DELIVERY_MARKER_PREFIX = "_supplied_"


@dataclass(frozen=True)
class Feed:
    """A landing directory that receives Parquet files for one shop ``table``."""

    spark: SparkSession
    table: str
    folder: str
    files_per_batch: int | None = None

    def stream(self) -> DataFrame:
        """Read the files as a stream using the table's declared schema."""
        reader = self.spark.readStream.schema(SCHEMAS[self.table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def landed(self, *names: str) -> DataFrame:
        """Read the named deliveries as a batch DataFrame."""
        reader = self.spark.read.schema(SCHEMAS[self.table])
        return reader.parquet(*[f"{self.folder}/{name}" for name in names])

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write ``df`` to its own subdirectory. A retry overwrites any partial output."""
        df.write.mode("overwrite").parquet(f"{self.folder}/{name}")


def replay(
    history: Mapping[Feed, DataFrame], arrival_col: str, num_deliveries: int
) -> Iterator[tuple[Feed, ...]]:
    """Replay historical tables into their feeds in equal time intervals of ``arrival_col``.

    Yields the feeds after each delivery. Each feed tracks a watermark, so replaying after an
    interruption or after the tables have grown delivers only new rows. This includes the remaining
    rows of a load that was only partially visible to the previous replay.
    """
    micros = F.unix_micros(arrival_col).alias("micros")
    arrivals = union_by_name(df.select(micros) for df in history.values())
    min_ts, max_ts = (
        ts or 0 for ts in arrivals.agg(F.min("micros"), F.max("micros")).first()
    )
    for feed, df in history.items():
        _deliver_late_rows(feed, df, F.col(arrival_col))
    for step in range(1, num_deliveries + 1):
        watermark = min_ts + (max_ts - min_ts) * step // num_deliveries
        for feed, df in history.items():
            _deliver_new_rows(feed, df, F.col(arrival_col), watermark)
        yield tuple(history)


def _read_delivery_watermarks(feed: Feed) -> list[int]:
    """Return the arrival watermark of each completed delivery, in delivery order."""
    markers = [
        name
        for name in folders.list_names(feed.spark, feed.folder)
        if _DELIVERY_MARKER_PREFIX in name
    ]
    deliveries = sorted(
        [*map(int, name.removeprefix(_DELIVERY_MARKER_PREFIX).split("_"))]
        for name in markers
    )
    return [watermark for _, watermark in deliveries]


def _deliver_new_rows(
    feed: Feed, df: DataFrame, arrival_col: Column, watermark: int
) -> None:
    watermarks = _read_delivery_watermarks(feed)
    if not watermarks or watermarks[-1] < watermark:
        new_rows = df.filter(arrival_col <= F.timestamp_micros(F.lit(watermark)))
        if watermarks:
            new_rows = new_rows.filter(
                arrival_col > F.timestamp_micros(F.lit(watermarks[-1]))
            )
        _deliver(feed, new_rows, len(watermarks), watermark)


def _deliver_late_rows(feed: Feed, df: DataFrame, arrival_col: Column) -> None:
    """Deliver late rows whose arrival timestamp equals the current watermark."""
    if watermarks := _read_delivery_watermarks(feed):
        at_watermark = arrival_col == F.timestamp_micros(F.lit(watermarks[-1]))
        names = [
            f"delivery_{i}" for i, ts in enumerate(watermarks) if ts == watermarks[-1]
        ]
        late_rows = df.filter(at_watermark).exceptAll(
            feed.landed(*names).filter(at_watermark)
        )
        if not late_rows.isEmpty():
            _deliver(feed, late_rows, len(watermarks), watermarks[-1])


def _deliver(feed: Feed, df: DataFrame, delivery_id: int, watermark: int) -> None:
    feed.deliver(df, f"delivery_{delivery_id}")
    folders.write_marker(
        feed.spark, f"{feed.folder}/{_DELIVERY_MARKER_PREFIX}{delivery_id}_{watermark}"
    )
