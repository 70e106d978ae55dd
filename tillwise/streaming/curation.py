"""Validate a stream of seller records and route them to curated or quarantine tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.frames import union_by_name
from tillwise.operators.cleaning import deduplicate
from tillwise.operators.incremental import merge_aggregates
from tillwise.operators.quality import validate_rows
from tillwise.operators.seller_records import TRADING_YEARS, parse_records, record_rules
from tillwise.sources.sinks import UpdatableTable, read_stored, write_curated
from tillwise.streaming.runner import start_job
from tillwise.workspace import staged

_RECORD_FIELDS = (
    "extract_id bigint, order_id bigint, revision int, order_date date, amount decimal(18,2), "
    "failed_rules array<string>"
)
_SEEN_FIELDS = "word bigint, bits bigint, batch bigint, id_range bigint"
# IDs are assigned in send order. A bitmap word covers 64 IDs, and a range about 67 million.
_WORD_BITS, _RANGE_BITS = 6, 26


@dataclass(frozen=True)
class RecordCuration:
    """Writes each ``extract_id`` once: to ``curated``, or with its raw text to ``quarantine``.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Instead,
    seen IDs are stored in a bitmap partitioned by ID range, and a batch reads and rewrites only
    the ranges that contain its IDs. Each batch writes its records to its own partitions, which a
    replay overwrites, and updates the bitmap last.
    """

    records: DataFrame
    folder: str
    years: tuple[int, int] = TRADING_YEARS

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that parses, validates and writes the new records of each batch."""
        return start_job(self.records, self._store, self.folder, trigger_interval)

    def stored(self) -> DataFrame:
        """Return the curated and quarantined records with a ``destination`` column."""
        spark = self.records.sparkSession
        schema = StructType.fromDDL(_RECORD_FIELDS)
        return union_by_name(
            read_stored(spark, f"{self.folder}/{dest}", schema).withColumn(
                "destination", F.lit(dest)
            )
            for dest in ("curated", "quarantine")
        )

    def _store(self, records: DataFrame, batch_id: int) -> None:
        schema = StructType.fromDDL(_SEEN_FIELDS)
        seen = UpdatableTable(
            records.sparkSession, f"{self.folder}/seen", schema, "id_range"
        )
        bit_offset = F.col("extract_id").bitwiseAND((1 << _WORD_BITS) - 1).cast("int")
        bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_offset)
        word_index = F.shiftright("extract_id", _WORD_BITS).alias("word")
        id_range = F.shiftright("extract_id", _RANGE_BITS).alias("id_range")

        seen.recover()
        bitmap = seen.read(records.agg(F.collect_set(id_range)).first()[0]).select(
            "word", "bits"
        )
        deduped = deduplicate(records, ["extract_id"], ["received_at"]).select(
            "*", word_index
        )
        is_new = F.coalesce(F.col("bits").bitwiseAND(bit_mask) == 0, F.lit(True))
        new_records = (
            deduped.join(bitmap, "word", "left").filter(is_new).select(*records.columns)
        )

        validated = validate_rows(parse_records(new_records), record_rules(self.years))
        with staged(
            validated.withColumn("batch", F.lit(batch_id).cast("bigint"))
        ) as staged_df:
            valid = staged_df.filter("is_valid").drop(
                "is_valid", "date_raw", "amount_raw"
            )
            with_year = valid.withColumn("order_year", F.year("order_date"))
            write_curated(with_year, f"{self.folder}/curated", ["order_year", "batch"])
            invalid = staged_df.filter(~F.col("is_valid")).drop("is_valid")
            write_curated(invalid, f"{self.folder}/quarantine", ["batch"])
            bitmap_updates = staged_df.select(
                word_index, bit_mask.alias("bits"), id_range
            )
            merge_aggregates(
                seen, bitmap_updates, ["word"], {"bits": F.bit_or}, batch_id
            )
