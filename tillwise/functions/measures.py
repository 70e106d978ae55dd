"""Sales measures. Monetary values use decimals so sums do not depend on the order of addition."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT = DecimalType(18, 2)
FRACTION = DecimalType(4, 2)
MONEY = DecimalType(38, 4)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def coalesce_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def revenue() -> Column:
    """Return ``gross * (1 - discount)`` per line, before tax and returns. Nulls count as 0."""
    return (coalesce_zero("gross") * (1 - _discount_or_zero())).cast(MONEY)


def discount_given() -> Column:
    """Return the discount amount of an order line, ``gross * discount``."""
    return (coalesce_zero("gross") * _discount_or_zero()).cast(MONEY)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles. Division by zero returns null instead of an error or infinity."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def _discount_or_zero() -> Column:
    # Match the literal to the column's type to avoid a widening cast on every row.
    return F.coalesce("discount", F.lit(0).cast(FRACTION))
