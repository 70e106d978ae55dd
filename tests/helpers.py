"""Helpers for comparing results against DuckDB and building test time series."""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import timedelta

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tests.shops import month
from tillwise.functions.calendar import MONTH, Coverage, Grain
from tillwise.operators.series import Series
from tillwise.plans import shop_sql
from tillwise.sources.tables import SCHEMAS

# Three years of quarterly data: a linear trend plus additive seasonality.
SEASONAL_OFFSETS = (-3, 1, 4, -2)
SEASONAL_TREND_VALUES = [100 + 10 * t + SEASONAL_OFFSETS[t % 4] for t in range(12)]

# Force large-table query plans on small tables: no broadcast joins, no partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that schema and rows match DuckDB's, ignoring row order and float rounding error."""
    actual = _sort_table(df.toArrow())
    expected = _sort_table(run_sql(data_dir, query))
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            arrays = (
                actual_col.drop_null().to_numpy(),
                expected_col.drop_null().to_numpy(),
            )
            np.testing.assert_allclose(
                *arrays, 1e-9, 1e-7, equal_nan=False, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(table: pa.Table) -> pa.Table:
    def to_sortable(values: pa.ChunkedArray) -> pa.ChunkedArray:
        if pa.types.is_list(values.type):
            return pc.binary_join(values.cast(pa.list_(pa.string())), "|")
        return values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values

    normalized = pa.table(
        {name: to_sortable(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        normalized.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return normalized.sort_by([(field.name, "ascending") for field in sort_fields])


def row_counts(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def column(df: DataFrame, name: str, order_by: str) -> list:
    return [row[name] for row in df.orderBy(order_by).collect()]


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def make_series(
    spark: SparkSession,
    values_by_key: Mapping[str | None, Sequence],
    grain: Grain = MONTH,
) -> Series:
    """Build series keyed by ``key``, starting January 2015. A None value is a missing period."""
    start = grain.number(month(0))
    length = max(map(len, values_by_key.values()))
    rows = [
        (key, grain.first_day(start + t), float(value))
        for key, values in values_by_key.items()
        for t, value in enumerate(values)
        if value is not None
    ]
    observed = spark.createDataFrame(rows, "key string, period date, y double")
    coverage = Coverage(
        grain.first_day(start), grain.first_day(start + length) - timedelta(1)
    )
    return Series(observed, ["key"], coverage.whole(grain))


def brand_histories(data_dir: str, measure: str) -> dict[str | None, np.ndarray]:
    """Compute each brand's monthly series in DuckDB, using complete months only."""
    query = f"""
        WITH {shop_sql.series(measure, "brand")}
        SELECT brand, list(CAST(y AS DOUBLE) ORDER BY t) AS ys FROM series GROUP BY brand
    """
    return {
        row["brand"]: np.array(row["ys"])
        for row in run_sql(data_dir, query).to_pylist()
    }
