"""Jobs that each fix one data quality issue and return the cleaned values alongside the input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import cast_columns
from tillwise.functions import parsing
from tillwise.functions.measures import AMOUNT, FRACTION, MONEY
from tillwise.operators import cleaning
from tillwise.operators.repairs import repair_lines
from tillwise.plans.shop import Shop
from tillwise.sources.sinks import write_exactly
from tillwise.sources.tables import read_all_columns, read_table
from tillwise.workspace import new_scratch_folder, stage


def parse_dates(
    spark: SparkSession, data_dir: str, formats: Sequence[str] = parsing.DATE_FORMATS
) -> DataFrame:
    """Parse the date of each seller record and report which format matched.

    Both columns are null unless the entire string, trimmed of spaces, is a valid date. Rows with a
    null ``matched_format`` help identify the formats to add for a new seller.
    """
    return _read_raw_column(spark, data_dir, "date_raw").withColumns(
        {
            "order_date": parsing.parse_date("date_raw", formats),
            "matched_format": parsing.matched_date_format("date_raw", formats),
        }
    )


def parse_amounts(
    spark: SparkSession, data_dir: str, marks: Sequence[str] = parsing.CURRENCY_SYMBOLS
) -> DataFrame:
    """Parse the amount of each seller record as an exact decimal.

    Currency symbols and digit group separators are ignored. Any other non-numeric text results in a
    null ``amount``.
    """
    amount = parsing.parse_amount("amount_raw", marks)
    return _read_raw_column(spark, data_dir, "amount_raw").withColumn("amount", amount)


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the priority of each seller record to its canonical label.

    Normalizes case and spacing, then applies ``label_aliases``. Unmapped labels are kept so that
    they can be found and added to the alias table.
    """
    aliases = read_all_columns(spark, data_dir, "label_aliases")
    raw_labels = _read_raw_column(spark, data_dir, "priority_raw")
    return cleaning.standardize_labels(raw_labels, "priority_raw", "priority", aliases)


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest seller record for each order.

    Records are ranked by highest ``revision``, then highest ``extract_id``, since a correction may
    arrive before its original. Records with a null ``order_id`` are deduplicated by ``extract_id``.
    """
    fallback_key = F.when(F.col("order_id").isNull(), F.col("extract_id"))
    records = read_all_columns(spark, data_dir, "order_extracts")
    return cleaning.deduplicate(
        records, ["order_id", fallback_key], ["revision", "extract_id"]
    )


def impute_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing order line values from other lines of the same product.

    Uses the median for amounts, the mode for quantities, the mean for shipping days and 0 for
    discounts. ``<column>_imputed`` flags imputed values so they can be filtered out downstream.
    """
    strategies = {
        "gross": "median",
        "quantity": "mode",
        "ship_days": "mean",
        "discount": F.lit(0).cast(FRACTION),
    }
    lines = Shop.open(spark, data_dir).sales("order_id", "product_id", *strategies)
    imputed = cleaning.impute_missing(lines, strategies, ["product_id"])
    return cast_columns(imputed, "double", "gross")


def repair_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair misplaced decimal points and missing amounts or quantities using ``usual_price``.

    Lines with a positive amount and quantity after repair are written to ``curated`` along with
    their original values. The rest are written unchanged to ``quarantine``. Both tables are
    partitioned by order year, and a rerun overwrites the partitions for the years in its input.
    Returns every line with its ``destination``.
    """
    output_dir = output_dir or new_scratch_folder(spark, "repaired")
    lines = read_all_columns(spark, data_dir, "order_lines")
    lines = lines.withColumn("order_year", F.year("order_date"))
    is_valid = F.coalesce((F.col("gross") > 0) & (F.col("quantity") > 0), F.lit(False))
    repaired = stage(repair_lines(lines))
    invalid_lines = cast_columns(
        repaired.filter(~is_valid).select(*lines.columns), AMOUNT, "gross"
    )
    years = repaired.agg(F.collect_set("order_year")).first()[0]
    for name, df in (
        ("curated", repaired.filter(is_valid)),
        ("quarantine", invalid_lines),
    ):
        write_exactly(df, f"{output_dir}/{name}", "order_year", years)

    destination = (
        F.when(is_valid, "curated").otherwise("quarantine").alias("destination")
    )
    value_cols = "quantity", "gross", "usual_price", "repair"
    return repaired.select(
        "order_id", "product_id", "order_date", *value_cols, destination
    )


def treat_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """Flag and cap line amounts outside their category's interquartile range (IQR) fences.

    Data entry errors can inflate amounts by a factor of 100. Preserves ``gross`` and adds the
    fences, ``is_outlier`` and ``gross_capped``.
    """
    lines = Shop.open(spark, data_dir).sales(
        "order_id", "product_id", "category", "gross"
    )
    capped = cleaning.treat_outliers(lines, "gross", ["category"], k, action="cap")
    return cast_columns(capped, "double", "lower_fence", "upper_fence", "gross_capped")


def clean_amounts_approx(
    spark: SparkSession, data_dir: str, k: float = 1.5
) -> DataFrame:
    """Impute and cap line amounts using approximate quartiles per category.

    A cheaper alternative to exact imputation and capping. ``gross_clean`` holds the result, and
    ``treatment`` records the action applied to the line.
    """
    lines = Shop.open(spark, data_dir).sales(
        "order_id", "product_id", "category", "gross"
    )
    cleaned = cleaning.fill_and_cap(lines, "gross", ["category"], k)
    return cast_columns(cleaned, MONEY, "gross_clean")


def _read_raw_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    columns = ["extract_id", column]
    return read_table(spark, data_dir, "order_extracts", columns).select(*columns)
