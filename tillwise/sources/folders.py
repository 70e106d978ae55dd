"""Hadoop FileSystem helpers that work on any file system Spark can read."""

import uuid

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file to record that a step has completed."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_max_marker(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """Return the highest number among ``<prefix><number>`` markers, or None if there are none."""
    markers = [name for name in list_names(spark, folder) if name.startswith(prefix)]
    return max((int(name.removeprefix(prefix)) for name in markers), default=None)


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size in bytes of each data file directly under ``folder``.

    Names starting with ``_`` or ``.`` are skipped because Spark ignores them.
    """
    fs, hadoop_path = _resolve_path(spark, folder)
    statuses = {
        status.getPath().getName(): status for status in fs.listStatus(hadoop_path)
    }
    return {
        name: status.getLen()
        for name, status in statuses.items()
        if name[0] not in "_."
    }


def move(spark: SparkSession, file: str, folder: str) -> None:
    """Publish a staged file by moving it into a table directory."""
    (fs, source), (_, target) = _resolve_path(spark, file), _resolve_path(spark, folder)
    if not (fs.mkdirs(target) and fs.rename(source, target)):
        raise OSError(f"could not move {file} to {folder}")


class OwnPath:
    """A temporary file or directory path that the current run owns and can safely delete."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self._spark = spark
        self.path = f"{parent}/{name}"

    @classmethod
    def unique(cls, spark: SparkSession, parent: str, purpose: str) -> "OwnPath":
        """Return a path with a UUID suffix to avoid collisions with other runs."""
        return cls(spark, parent, f"{purpose}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        """Recursively delete the path."""
        fs, hadoop_path = _resolve_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
