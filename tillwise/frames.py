"""DataFrame utilities shared across the package."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def cast_columns(df: DataFrame, data_type: DataType | str, *names: str) -> DataFrame:
    """Cast the named columns to ``data_type``, preserving column order."""
    return df.withColumns({name: F.col(name).cast(data_type) for name in names})


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so dots in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")
