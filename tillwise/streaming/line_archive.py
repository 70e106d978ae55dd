"""Archive a stream of order lines to a table that supports small-file compaction."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.sources.sinks import FILE_BYTES, UpdatableTable
from tillwise.streaming.runner import start_job


@dataclass(frozen=True)
class LineArchive:
    """Appends each line exactly once to ``lines``, partitioned by ``order_year``.

    Each batch writes its own files. Call ``table.compact()`` between runs of the stream to compact
    them.
    """

    lines: DataFrame
    folder: str
    file_bytes: int = FILE_BYTES

    @property
    def table(self) -> UpdatableTable:
        """The table of archived order lines."""
        spark = self.lines.sparkSession
        schema = _with_order_year(self.lines).schema
        return UpdatableTable(
            spark, f"{self.folder}/lines", schema, "order_year", self.file_bytes
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that appends each batch to the archive."""
        return start_job(self.lines, self._store, self.folder, trigger_interval)

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        self.table.append(_with_order_year(lines), batch_id)


def _with_order_year(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_year", F.year("order_date"))
