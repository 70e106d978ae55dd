"""Repair mistyped and missing order line values using each product's median unit price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import AMOUNT, coalesce_zero
from tillwise.operators.joins import lookup
from tillwise.operators.quantiles import lower_medians
from tillwise.workspace import stage

# A ratio of actual to expected amount in this range indicates a missing decimal point.
DECIMAL_SHIFT_RANGE = (50, 200)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Repair ``gross`` and ``quantity``, keeping the original values as ``<column>_before``.

    ``usual_price`` is the lower median unit price of the line's product in its ``order_year``.
    ``repair`` records the fix: a ``decimal_point``, or a null or 0 ``gross`` or ``quantity`` that
    was imputed from the other. In all other cases it is null and the values are unchanged.
    """
    gross = F.col("gross")
    quantity = F.col("quantity")
    usual_price = F.col("usual_price")
    keys = ["product_id", "order_year"]
    valid_lines = lines.filter(
        (gross > 0) & (quantity > 0) & F.col("product_id").isNotNull()
    )
    unit_price = F.round(F.try_divide(gross, quantity), 2).cast(AMOUNT)
    prices = lower_medians(
        valid_lines.withColumn("usual_price", unit_price), "usual_price", keys
    )

    expected = usual_price * quantity
    has_decimal_shift = gross.between(
        *[F.try_multiply(expected, F.lit(n)) for n in DECIMAL_SHIFT_RANGE]
    )
    repair_type = (
        F.when((quantity > 0) & has_decimal_shift, "decimal_point")
        .when((quantity > 0) & (coalesce_zero(gross) == 0), "gross")
        .when((gross > 0) & (coalesce_zero(quantity) == 0), "quantity")
    )
    repair = F.col("repair")
    rescaled_gross = F.when(repair == "decimal_point", F.round(gross / 100, 2))
    imputed_quantity = F.greatest(
        F.round(F.try_divide(gross, usual_price)).cast("bigint"), F.lit(1)
    )
    flagged = lookup(lines, stage(prices), keys).withColumn(
        "repair", F.when(usual_price > 0, repair_type)
    )
    return flagged.withColumns(
        {
            "gross_before": gross,
            "quantity_before": quantity,
            "gross": rescaled_gross.when(repair == "gross", expected).otherwise(gross),
            "quantity": F.when(repair == "quantity", imputed_quantity).otherwise(
                quantity
            ),
        }
    )
