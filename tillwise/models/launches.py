"""Cold-start demand forecasts for products with no sales history."""

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.calendar import Coverage
from tillwise.functions.measures import coalesce_zero
from tillwise.operators.joins import lookup
from tillwise.workspace import stage

_DAYS_PER_YEAR = 365.25
# Prior weight, in number of launches, that shrinks each category effect towards zero.
_RIDGE_PENALTY = 10


def with_launch_units(
    sales: DataFrame, catalog: DataFrame, coverage: Coverage, days: int
) -> DataFrame:
    """Add ``y`` to the catalog: units sold in the launch window, or null if not fully covered."""
    age_days = F.datediff("order_date", "launch_date")
    launch_sales = sales.filter(age_days.between(0, days - 1)).groupBy("product_id")
    joined = catalog.join(
        launch_sales.agg(F.sum("units").alias("y")), "product_id", "left"
    )
    is_covered = F.col("launch_date").between(
        coverage.first, coverage.last - timedelta(days - 1)
    )
    return joined.withColumn("y", F.when(is_covered, coalesce_zero("y")))


def forecast_launches(launches: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Predict ``yhat`` for launches after ``cutoff``, training on launch windows completed by then.

    Fits a ridge regression of log units on category, price, trend and annual seasonality.
    ``yhat`` is null if there are no earlier launches to train on.
    """
    log_price = F.log1p(F.when(F.col("list_price") >= 0, F.col("list_price")))
    log_units = F.log1p(F.greatest("y", F.lit(0)))
    launches = stage(launches.withColumns({"label": log_units, "log_price": log_price}))
    is_complete = F.col("y").isNotNull() & (
        F.col("launch_date") <= cutoff - timedelta(days - 1)
    )
    train_df = launches.filter(is_complete)
    is_new = F.col("launch_date") > cutoff
    mean_label, max_label, mean_log_price = train_df.agg(
        F.avg("label"), F.max("label"), coalesce_zero(F.avg("log_price"))
    ).first()

    new_launches = launches.filter(is_new)
    yhat = F.lit(None).cast("double")
    if mean_label is not None:
        effect = F.sum(F.col("label") - mean_label) / (F.count("*") + _RIDGE_PENALTY)
        category_effects = train_df.groupBy("category").agg(effect.alias("effect"))
        years = F.datediff("launch_date", F.lit(cutoff)) / _DAYS_PER_YEAR
        price = F.coalesce("log_price", F.lit(mean_log_price))
        angle = 2 * math.pi * years
        features = array_to_vector(
            F.array("effect", price, years, F.sin(angle), F.cos(angle))
        )
        enriched = lookup(launches, category_effects, ["category"], match_nulls=True)
        examples = enriched.withColumn("features", features)
        model = LinearRegression(regParam=0.1, solver="normal").fit(
            examples.filter(is_complete)
        )
        new_launches = model.transform(examples.filter(is_new))
        yhat = F.expm1(F.least(F.greatest("prediction", F.lit(0.0)), F.lit(max_label)))
    return new_launches.select("product_id", "launch_date", "y", yhat.alias("yhat"))
