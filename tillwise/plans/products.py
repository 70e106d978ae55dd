"""Product analytics jobs: revenue contribution, demand patterns and market basket analysis."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import MONTH, in_years
from tillwise.functions.measures import coalesce_zero, safe_divide, revenue
from tillwise.operators import demand, ranking, year_on_year
from tillwise.operators.baskets import find_frequent_pairs
from tillwise.operators.joins import aggregate
from tillwise.operators.ranking import ABC_THRESHOLDS
from tillwise.operators.slicing import Members
from tillwise.plans.shop import CATEGORY, PRODUCT, Shop
from tillwise.workspace import stage


def abc_classes(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = CATEGORY,
    cuts: Sequence[float] = ABC_THRESHOLDS,
) -> DataFrame:
    """Classify products as A, B or C by cumulative share of their group's revenue.

    Best sellers up to the first threshold in ``cuts`` are A and the long tail beyond the second is
    C, which helps planners prioritize.
    """
    totals = _filter_known_product_revenue(Shop.open(spark, data_dir), by)
    return ranking.abc_classes(totals, "product_id", "revenue", by, cuts)


def abc_migration(
    spark: SparkSession, data_dir: str, cuts: Sequence[float] = ABC_THRESHOLDS
) -> DataFrame:
    """Count year-over-year product transitions between shop-wide ABC classes.

    Returns one row per complete year and pair of classes, with the revenue change. The class
    ``none`` marks launches and retirements.
    """
    shop = Shop.open(spark, data_dir)
    return year_on_year.abc_migration(
        _filter_known_product_revenue(shop, ["order_year"]), shop.coverage, cuts
    )


def top_n(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    by: Sequence[str] = ("order_year", "category"),
    start: date | None = None,
    end: date | None = None,
    members: Members | None = None,
) -> DataFrame:
    """Return the top ``n`` and bottom ``n`` products by revenue in each group.

    ``rank_no`` starts from the best or worst product, depending on ``side``. A product is ranked
    only in groups where it has order lines.
    """
    shop = Shop.open(spark, data_dir).sliced(start, end, members)
    totals = _filter_known_product_revenue(shop, by)
    with_side = totals.withColumn("side", F.explode(F.lit(["best", "worst"])))
    sort_key = F.when(F.col("side") == "best", F.col("revenue")).otherwise(
        -F.col("revenue")
    )
    ranked = ranking.top_n(
        with_side, [sort_key.desc(), F.asc("product_id")], n, [*by, "side"]
    )
    return ranked.select(*by, "side", "rank_no", "product_id", "revenue")


def top_movers(
    spark: SparkSession,
    data_dir: str,
    n: int = 100,
    year_before: int = 2023,
    year_after: int = 2024,
) -> DataFrame:
    """Return the ``n`` products with the largest absolute revenue change between two years.

    Gains and losses are ranked together, and a year without order lines counts as 0.
    """
    sales = Shop.open(spark, data_dir).sales("product_id", "order_date", "revenue")
    before, after = (
        in_years("order_date", year, year) for year in (year_before, year_after)
    )
    movers = ranking.top_movers(_with_product(sales), "product_id", before, after, n)
    revenue_columns = "revenue_before", "revenue_after", "revenue_change"
    return movers.select("rank_no", "product_id", *revenue_columns)


def net_revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly net revenue per category, brand and product, ranked by returned revenue.

    ``loss_rate`` excludes revenue from lines whose return status is unknown. Ties share a rank.
    """
    returned = F.col("returned")
    measures = ["revenue", "returned_revenue", "unknown_revenue"]
    product_totals = Shop.open(spark, data_dir).totals(
        ["order_year", "category", "brand", "product_id"],
        measures,
        returned_revenue=coalesce_zero(F.when(returned, revenue())),
        unknown_revenue=coalesce_zero(F.when(returned.isNull(), revenue())),
    )
    dimensions = [
        "category",
        "brand",
        F.col("product_id").cast("string").alias("product"),
    ]
    unpivoted = product_totals.unpivot(
        ["order_year", *measures], dimensions, "dimension", "member"
    )
    partition_by = ["order_year", "dimension"]
    totals = aggregate(
        unpivoted, [*partition_by, "member"], dict.fromkeys(measures, F.sum)
    )
    sold, lost, unknown = map(F.col, measures)
    loss_rate = F.when(sold > unknown, safe_divide(lost, sold - unknown))
    net_totals = stage(
        totals.withColumns({"net_revenue": sold - lost, "loss_rate": loss_rate})
    )
    return ranking.with_ranks(net_totals, "returned_revenue", partition_by)


def price_volume_bridge(
    spark: SparkSession, data_dir: str, by: Sequence[str] = CATEGORY
) -> DataFrame:
    """Decompose each group's yearly revenue change into volume, price and product range effects.

    The three effects add up to the change from ``revenue_before`` to ``revenue_after``. Only
    complete years are compared.
    """
    shop = Shop.open(spark, data_dir)
    yearly_totals = shop.totals(["product_id", *by, "order_year"], ["revenue", "units"])
    return year_on_year.price_volume_bridge(yearly_totals, by, shop.coverage)


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find frequently co-purchased product pairs, with confidence and lift, for cross-selling.

    Confidence is the fraction of one product's orders that also contain the other. A ``lift`` above
    1 means the pair co-occurs more often than expected by chance.
    """
    return find_frequent_pairs(
        Shop.open(spark, data_dir).sales("order_id", "product_id"), min_orders
    )


def classify_demand(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT
) -> DataFrame:
    """Classify monthly demand by intermittency and variability to guide forecast model selection.

    Smooth and erratic series suit the trend and seasonal models; intermittent and lumpy ones suit
    ``forecast_intermittent``.
    """
    return demand.classify_demand(Shop.open(spark, data_dir).series("units", keys))


def discount_elasticity(
    spark: SparkSession, data_dir: str, by: Sequence[str] = CATEGORY
) -> DataFrame:
    """Estimate the price elasticity of line quantity from within-product discount variation.

    An ``elasticity`` of -1 means 1% more units on a line for each 1% off the price. It does not
    measure the effect on order count.
    """
    sales = Shop.open(spark, data_dir).sales("product_id", *by, "quantity", "discount")
    return demand.discount_elasticity(sales, by)


def product_life_cycle(
    spark: SparkSession, data_dir: str, by: Sequence[str] = CATEGORY
) -> DataFrame:
    """Compute units sold per product by months since launch, to plan launches and clearances.

    Excludes products without a launch date and sales before the launch month.
    """
    shop = Shop.open(spark, data_dir)
    sales = shop.sales(*by, "launch_date", "units", period=MONTH.start("order_date"))
    catalog = shop.table("products", *by, "launch_date")
    curve = demand.life_cycle(sales, catalog, by, shop.coverage.whole(MONTH))
    return curve.withColumnRenamed("age", "months_since_launch")


def _with_product(df: DataFrame) -> DataFrame:
    return df.filter(F.col("product_id").isNotNull())


def _filter_known_product_revenue(shop: Shop, by: Sequence[str]) -> DataFrame:
    return _with_product(shop.totals(["product_id", *by], ["revenue"]))
