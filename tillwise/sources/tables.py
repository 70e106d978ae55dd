"""Schemas and readers for shop tables at ``<data_dir>/<name>.parquet`` (a file or directory)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "order_lines": (
        "order_id bigint, order_date date, customer_id bigint, product_id bigint, "
        "quantity bigint, gross decimal(18,2), discount decimal(4,2), ship_date date, "
        "returned boolean, loaded_at timestamp"
    ),
    "order_headers": (
        "order_id bigint, placed_at timestamp, sales_channel string, payment_raw string, "
        "delivery_fee decimal(18,2), order_total decimal(18,2), loaded_at timestamp"
    ),
    "products": (
        "product_id bigint, title string, category string, brand string, "
        "list_price decimal(18,2), weight_g int, launch_date date, blurb string"
    ),
    "customer_accounts": "customer_id bigint, segment string, state_id bigint, signup_date date",
    "states": "state_id bigint, state_name string, region_name string",
    "promotions": "promo_name string, start_date date, end_date date",
    "order_extracts": (
        "extract_id bigint, order_id bigint, revision int, date_raw string, amount_raw string, "
        "priority_raw string, note string, received_at timestamp"
    ),
    "csv_lines": "file_name string, line_no bigint, layout int, raw_line string",
    "label_aliases": "raw_label string, clean_label string",
    "demand_plans": (
        "plan_id bigint, product_id bigint, planner string, origin_month date, "
        "target_month date, planned_units decimal(12,2)"
    ),
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(df: DataFrame, name: str, required: Sequence[str]) -> DataFrame:
    """Return ``df``, or raise :class:`MissingColumnsError` listing all missing required columns."""
    missing = [column for column in required if column not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"table {name} lacks the columns {', '.join(missing)}"
        )
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, required: Sequence[str] = ()
) -> DataFrame:
    """Read a table, failing fast if a required column is missing."""
    return require_columns(
        spark.read.parquet(f"{data_dir}/{name}.parquet"), name, required
    )


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and select exactly its declared columns, in schema order."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return read_table(spark, data_dir, name, columns).select(*columns)
