"""Idempotent Parquet sinks that can be rerun without duplicating or losing rows."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.frames import empty_df, quoted
from tillwise.sources import folders
from tillwise.sources.folders import OwnPath

_log = logging.getLogger(__name__)

PartitionValue = int | date | str | None

# Spark's placeholder for null values in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Target size of published files. Files under a quarter of this size are compaction candidates.
FILE_BYTES = 128 << 20

# A task writing more partitions than this sorts its remaining rows instead of opening more files.
_MAX_OPEN_FILES = 16
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a job's output table, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*map(quoted, schema.names))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the entire table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return read_stored(df.sparkSession, path, df.schema)


def write_curated(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, leaving all others unchanged.

    Rebalances first so a partition's file count depends on its size, not on the number of tasks.
    """
    replace_partitions(
        df.hint("rebalance", *map(F.col, partition_by)), path, partition_by
    )


def write_exactly(
    df: DataFrame, path: str, partition_by: str, partitions: Collection[int]
) -> None:
    """Like :func:`write_curated`, but also truncate any of ``partitions`` absent from ``df``."""
    write_curated(df, path, [partition_by])
    for value in set(partitions) - set(df.agg(F.collect_set(partition_by)).first()[0]):
        if folders.exists(
            df.sparkSession, partition_path := f"{path}/{partition_by}={value}"
        ):
            write_table(df.drop(partition_by).limit(0), partition_path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Like :func:`write_curated`, but skip rebalancing for data already partitioned for output."""
    _write_partitioned(df, path, partition_by, "dynamic")


def _write_partitioned(
    df: DataFrame, path: str, partition_by: Sequence[str], mode: str
) -> None:
    """Write partitioned Parquet using concurrent output writers to avoid a sort.

    By default, each task sorts its rows by partition even if they all belong to the same one, using
    about ten times the output size in memory. A writer limit set on the session takes precedence.
    """
    conf = df.sparkSession.conf
    original_limit = conf.get(_MAX_OPEN_FILES_SETTING)
    conf.set(_MAX_OPEN_FILES_SETTING, int(original_limit) or _MAX_OPEN_FILES)
    try:
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(_MAX_OPEN_FILES_SETTING, original_limit)


@dataclass(frozen=True)
class UpdatableTable:
    """A plain partitioned Parquet table that supports read-modify-write updates.

    Overwriting in place would lose rows if the job were interrupted. New rows are therefore fully
    staged under ``_rewrites`` before being published, and the next writer completes any interrupted
    publish. All rewrites share one staging directory, so failed runs do not accumulate copies.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    file_bytes: int = FILE_BYTES

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        if partitions is None:
            return read_stored(self.spark, self.path, self.schema)
        partition_paths = (
            f"{self.path}/{self._folder_name(value)}" for value in partitions
        )
        existing_paths = [
            path for path in partition_paths if folders.exists(self.spark, path)
        ]
        if not existing_paths:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*existing_paths).select(*self.schema.names)

    def file_sizes(self) -> dict[str, list[int]]:
        """Return data file sizes in bytes, keyed by the partition value in the directory name."""
        return self._file_sizes(self.path)

    def append(self, rows: DataFrame, batch: int) -> None:
        """Idempotently append a streaming micro-batch as new files.

        Files are fully staged, then moved one at a time. A retry moves only the remaining files.
        """
        self.recover()
        staging_dir = f"{self.path}/_incoming"
        if not folders.exists(
            self.spark, staged_marker := f"{staging_dir}/_batch-{batch}"
        ):
            self._stage(rows.hint("rebalance", F.col(self.partition_by)), staging_dir)
            folders.write_marker(self.spark, staged_marker)
        for name in self._partition_folders(staging_dir):
            for file in folders.file_sizes(self.spark, f"{staging_dir}/{name}"):
                folders.move(
                    self.spark, f"{staging_dir}/{name}/{file}", f"{self.path}/{name}"
                )

    def rewrite(self, partitions: Collection[PartitionValue], rows: DataFrame) -> None:
        """Overwrite ``partitions`` with ``rows``, truncating any that receive no rows."""
        _log.info("rewriting %d partitions of %s", len(partitions), self.path)
        staging = OwnPath(self.spark, self._rewrites, "rows")
        self._stage(rows, staging.path)
        to_truncate = set(map(self._folder_name, partitions)) - {
            *self._partition_folders(staging.path)
        }
        for name in to_truncate:
            folders.write_marker(self.spark, f"{staging.path}/_emptied/{name}")
        ready_marker = OwnPath.unique(self.spark, self._rewrites, "ready")
        folders.write_marker(self.spark, ready_marker.path)
        self._publish()
        # Delete the marker first so a partially deleted staging directory is never seen as ready.
        ready_marker.discard()
        staging.discard()

    def compact(self) -> None:
        """Compact partitions with multiple small files, plus any from an interrupted rewrite."""
        to_compact = set(self.recover())
        for value, sizes in self.file_sizes().items():
            num_small_files = sum(size < self.file_bytes / 4 for size in sizes)
            if num_small_files > 1 or (len(sizes) > 1 and self._file_count(sizes) == 1):
                to_compact.add(value)
        if to_compact:
            self.rewrite(to_compact, self.read(to_compact))

    def recover(self) -> list[str]:
        """Complete a rewrite that was staged but not fully published, and return its partitions.

        Call this before reading existing rows to compute an update.
        """
        names = folders.list_names(self.spark, self._rewrites)
        published = []
        for name in names:
            if name.startswith("ready-") and f"done-{name}" not in names:
                _log.warning("finishing an interrupted rewrite of %s", self.path)
                published = self._publish()
                folders.write_marker(self.spark, f"{self._rewrites}/done-{name}")
        return published

    @property
    def _rewrites(self) -> str:
        return f"{self.path}/_rewrites"

    def _folder_name(self, value: PartitionValue) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _partition_folders(self, path: str) -> list[str]:
        names = folders.list_names(self.spark, path)
        return [name for name in names if name.startswith(self._folder_name(""))]

    def _file_sizes(self, path: str) -> dict[str, list[int]]:
        return {
            name.partition("=")[2]: [
                *folders.file_sizes(self.spark, f"{path}/{name}").values()
            ]
            for name in self._partition_folders(path)
        }

    def _file_count(self, sizes: Sequence[int]) -> int:
        return max(1, round(sum(sizes) / self.file_bytes))

    def _stage(self, rows: DataFrame, staging_dir: str) -> None:
        _write_partitioned(rows, staging_dir, [self.partition_by], "static")

    def _publish(self) -> list[str]:
        """Copy the staged partitions into the table with a target file size of ``file_bytes``."""
        staging_dir = f"{self._rewrites}/rows"
        rows = read_stored(self.spark, staging_dir, self.schema)
        file_counts = {
            value: self._file_count(sizes)
            for value, sizes in self._file_sizes(staging_dir).items()
        }
        if file_counts:
            partition_str = F.coalesce(
                F.col(self.partition_by).cast("string"), F.lit(_NULL_PARTITION)
            )
            partition_index = (
                F.array_position(F.lit(list(file_counts)), partition_str) - 1
            )
            file_offset = F.lit([0, *accumulate(file_counts.values())])[partition_index]
            num_files = F.lit(list(file_counts.values()))[partition_index]
            # Row IDs generated over a file scan are deterministic across task retries.
            file_no = file_offset + F.pmod(
                F.xxhash64(F.monotonically_increasing_id()), num_files
            )
            with_file_no = rows.withColumn("_file_no", file_no.cast("int"))
            repartitioned = with_file_no.repartitionById(
                sum(file_counts.values()), "_file_no"
            ).drop("_file_no")
            replace_partitions(repartitioned, self.path, [self.partition_by])
        for name in folders.list_names(self.spark, f"{staging_dir}/_emptied"):
            write_table(rows.drop(self.partition_by).limit(0), f"{self.path}/{name}")
        return list(file_counts)
