"""Persist intermediate results to shared storage that survives executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.folders import OwnPath
from tillwise.sources.sinks import write_table

_scratch_folders: list[OwnPath] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    If none is set, a session on a single machine gets a temporary folder that lasts until the
    process ends. A cluster does not, because its executors could not see it.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillwise-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    folder = OwnPath.unique(spark, shared_folder(spark), purpose)
    _scratch_folders.append(folder)
    return folder.path


def discard_scratch() -> None:
    """Delete this process's scratch folders. Call this only once no DataFrame depends on them."""
    while _scratch_folders:
        _scratch_folders.pop().discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, so that downstream actions and task retries see the same rows.

    Uses a reliable checkpoint, which is fast for small data and preserves partitions and row order.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet, which reads back faster than :func:`materialize` for large data."""
    return write_table(df, new_scratch_folder(df.sparkSession, "stage"))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but clean up after the block so long-running jobs do not leak files."""
    folder = OwnPath.unique(df.sparkSession, shared_folder(df.sparkSession), "stage")
    try:
        yield write_table(df, folder.path)
    finally:
        folder.discard()
