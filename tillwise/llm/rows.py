"""Helpers for passing input rows through an operator without column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.frames import quoted
from tillwise.workspace import stage


def pack_rows(
    df: DataFrame, exclude_cols: tuple[str, ...], **working_cols: Column
) -> DataFrame:
    """Stage each row as a ``record`` struct alongside ``working_cols`` and a unique ``row`` id.

    The id distinguishes duplicate rows and is stable across retries because it is materialized.
    Passes that read only the working columns never scan the records. ``exclude_cols`` are omitted
    from the struct so that ``record.*`` can be selected alongside new columns with those names.
    """
    record_cols = [quoted(name) for name in df.drop(*exclude_cols).columns]
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    row_id = F.monotonically_increasing_id().alias("row")
    return stage(
        df.select(*aliased_cols, row_id, F.struct(*record_cols).alias("record"))
    )


def uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / float(2**53)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
