"""Parsing and validation of seller order records, shared by the batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import in_years
from tillwise.functions.measures import AMOUNT
from tillwise.functions.parsing import parse_amount, parse_date, parse_whole_number
from tillwise.operators.cleaning import deduplicate, impute_missing, standardize_labels
from tillwise.operators.quality import validate_rows

# The inclusive range of years in which an order date is considered valid.
TRADING_YEARS = (2015, 2025)


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``amount``, parsed from ``date_raw`` and ``amount_raw``."""
    return records.withColumns(
        {"order_date": parse_date("date_raw"), "amount": parse_amount("amount_raw")}
    )


def record_rules(years: tuple[int, int] = TRADING_YEARS) -> dict[str, Column]:
    """Return the validation rules that a parsed record must pass to be curated."""
    return {
        "amount_positive": F.col("amount") > 0,
        "date_in_range": in_years("order_date", *years),
        "has_order_id": F.col("order_id").isNotNull(),
    }


def parse_latest_records(
    raw: DataFrame, aliases: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Parse raw string records into typed columns and keep the latest record for each order.

    Records without an order id cannot be identified as duplicates, so they are all kept.
    """
    integer_cols = {name: parse_whole_number(name) for name in ("order_id", "revision")}
    surrogate_key = F.when(F.col("order_id").isNull(), F.monotonically_increasing_id())
    typed = (
        parse_records(raw)
        .withColumns(integer_cols)
        .withColumn("_own_key", surrogate_key)
    )
    standardized = standardize_labels(typed, "priority_raw", "priority", aliases)
    value_cols = ["revision", "order_date", "amount", "priority"]
    projected = standardized.select("order_id", *value_cols, *extra_cols, "_own_key")
    return deduplicate(projected, ["order_id", "_own_key"], value_cols).drop("_own_key")


def fill_and_validate(
    records: DataFrame, years: tuple[int, int] = TRADING_YEARS
) -> DataFrame:
    """Impute missing amounts in the output of :func:`parse_latest_records`, then validate it.

    The input is already deduplicated, so a record sent twice does not bias the median.
    """
    imputed = impute_missing(records, {"amount": "median"}, ["priority"])
    rounded = imputed.withColumn("amount", F.col("amount").cast(AMOUNT))
    flagged = rounded.withColumnRenamed("amount_imputed", "was_imputed")
    return validate_rows(flagged, record_rules(years))
