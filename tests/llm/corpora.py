"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from collections.abc import Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

TEXTS_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "id key row record node label block bytes doc version lines page host range tie place count "
    "group vector cell turns number bits first"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé ño ßa".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str = TEXTS_SCHEMA
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names need quoting or may collide with an operator's internal columns."""
    names = [
        name
        for name in (*INTERNAL_COLUMN_NAMES, "with.dot", *extra_names)
        if name not in df.columns
    ]
    return df.select("*", *[F.lit("extra").alias(name) for name in names])


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def query_rows(data_dir: str, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        return conn.sql(query).fetchall()
