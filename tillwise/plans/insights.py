"""Jobs that analyze sales patterns: customer segments, seasonality, drivers and anomalies."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import MONTH, iso_weekday
from tillwise.models import DEFAULT_SEED, clusters, repeat_purchase
from tillwise.models.importance import feature_importance
from tillwise.models.returns import with_return_probability
from tillwise.operators.customers import RFM_INPUTS, rfm_measures
from tillwise.operators.findings import MIN_STRENGTH, digest
from tillwise.operators.series import Series
from tillwise.plans.shop import BRAND, Shop
from tillwise.workspace import stage

# Account segments classified as business customers.
BUSINESS_SEGMENTS = ("Small Business", "Wholesale")


def segment_customers(
    spark: SparkSession, data_dir: str, k: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster customers by recency, frequency and revenue; segment 1 is the least valuable.

    The measures are standardized first. An outlier, such as a reseller, may form its own
    segment.
    """
    shop = Shop.open(spark, data_dir)
    measures = rfm_measures(shop.sales(*RFM_INPUTS), shop.coverage.last)
    return clusters.segment_customers(measures, k, seed)


def cluster_season_profiles(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BRAND,
    k: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster keys by the seasonal profile of their monthly units, so they can be planned together.

    Clustering depends on the profile's shape, not on sales volume. Cluster 1 is the largest.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    clustered = clusters.cluster_season_profiles(series, k, seed)
    return clustered.withColumnRenamed("peak_position", "peak_month")


def sales_drivers(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank the predictors of order line quantity by random forest feature importance.

    The importances sum to 1. Lines with a missing quantity or feature are excluded, and
    ``rows_used`` counts the rest.
    """
    measures = "discount", "list_price", "weight_g"
    date_features = {
        "order_month": F.month("order_date"),
        "iso_weekday": iso_weekday("order_date"),
    }
    sales = Shop.open(spark, data_dir).sales(
        "quantity", "segment", *measures, **date_features
    )
    is_business = F.when(F.col("segment").isin(*BUSINESS_SEGMENTS), 1).otherwise(0)
    lines = sales.withColumn("is_business", is_business)
    return feature_importance(
        lines, [*measures, "is_business", *date_features], "quantity", seed
    )


def predict_repeat_purchase(
    spark: SparkSession, data_dir: str, horizon_days: int = 180, holdout_days: int = 180
) -> DataFrame:
    """Predict each customer's repurchase probability as of ``holdout_days`` before the last order.

    The holdout period provides the actual outcomes. Use ``holdout_days=0`` to predict future
    purchases.
    """
    shop = Shop.open(spark, data_dir)
    cutoff = shop.coverage.last - timedelta(days=holdout_days)
    sales = shop.sales("customer_id", "order_date")
    return repeat_purchase.predict_repeat_purchase(sales, cutoff, horizon_days)


def predict_returns(
    spark: SparkSession, data_dir: str, holdout_days: int = 365
) -> DataFrame:
    """Predict the return probability of each order line in the last ``holdout_days``.

    Probabilities are estimated by category and product from all earlier lines with a known outcome,
    and are reported alongside the actual outcome.
    """
    shop = Shop.open(spark, data_dir)
    hierarchy = ["category", "product_id"]
    holdout_start = shop.coverage.last - timedelta(days=holdout_days - 1)
    training_slice = shop.sliced(end=holdout_start, members={"returned": [False, True]})
    return_flag = F.col("returned").cast("int")
    outcomes = training_slice.totals(
        hierarchy, ["lines", "returns"], returns=return_flag
    )
    columns = "order_id", "product_id", "order_date", "returned"
    holdout = shop.sliced(start=holdout_start).sales(*columns, "category")
    return with_return_probability(holdout, outcomes, hierarchy).select(
        *columns, "probability"
    )


def insight_digest(
    spark: SparkSession, data_dir: str, n: int = 20, min_strength: float = MIN_STRENGTH
) -> DataFrame:
    """Return the top trends, breaks and shifts across categories, brands, regions and segments.

    The result is a short ranked summary. Each row has its metrics and a human-readable ``finding``.
    """
    shop = Shop.open(spark, data_dir)

    def aggregate_monthly(*dimensions: str) -> DataFrame:
        totals = shop.totals(
            [*dimensions, "period"], ["revenue"], period=MONTH.start("order_date")
        )
        return totals.unpivot(
            ["period", "revenue"], list(dimensions), "dimension", "member"
        )

    keys = ["dimension", "member"]
    unpivoted = aggregate_monthly("category", "brand").union(
        aggregate_monthly("region_name", "segment")
    )
    monthly_revenue = stage(
        unpivoted.groupBy(*keys, "period").agg(F.sum("revenue").alias("y"))
    )
    return digest(
        Series(monthly_revenue, keys, shop.coverage.whole(MONTH)), n, min_strength
    )
