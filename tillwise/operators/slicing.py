"""Filters and calendar attributes for any sales table."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import fiscal_year, iso_weekday

# Maps column names to their allowed values, as supplied by dashboard filters.
Members = Mapping[str, Collection[object]]


def filter_sales(
    sales: DataFrame,
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Filter to rows with ``start <= order_date < end`` and values allowed by ``members``.

    If the table has ``order_year``, it is filtered on too, to enable partition pruning.
    """
    has_year = "order_year" in sales.columns
    if start is not None:
        sales = sales.filter(F.col("order_date") >= start)
        sales = sales.filter(F.col("order_year") >= start.year) if has_year else sales
    if end is not None:
        sales = sales.filter(F.col("order_date") < end)
        sales = sales.filter(F.col("order_year") <= end.year) if has_year else sales
    for column, allowed_values in (members or {}).items():
        sales = sales.filter(F.col(column).isin(list(allowed_values)))
    return sales


def add_calendar(
    df: DataFrame, date_col: str, fiscal_start_month: int = 1
) -> DataFrame:
    """Add a date's year, quarter, month, ISO week and weekday, weekend flag and fiscal year."""
    return df.withColumns(
        {
            "order_year": F.year(date_col),
            "order_quarter": F.quarter(date_col),
            "order_month": F.month(date_col),
            "iso_week": F.weekofyear(date_col),
            "iso_weekday": iso_weekday(date_col),
            "is_weekend": iso_weekday(date_col) >= 6,
            "fiscal_year": fiscal_year(date_col, fiscal_start_month),
        }
    )
