"""Jobs that forecast each series from its own history and evaluate forecast accuracy.

All jobs use complete months only, so a partial month is never mistaken for a drop in sales.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.calendar import DAY, MONTH, Coverage
from tillwise.functions.fitting import daily_regression, holt_winters
from tillwise.functions.forecasters import (
    Forecaster,
    demand_rate,
    naive,
    seasonal_naive,
    trend_seasonal,
)
from tillwise.functions.measures import coalesce_zero
from tillwise.operators import forecasting
from tillwise.operators.automatic import choose_methods
from tillwise.operators.cleaning import deduplicate
from tillwise.operators.forecasting import BASELINE_MODELS, SMOOTHING_GRID
from tillwise.operators.promotions import promoted_days
from tillwise.operators.series import Series
from tillwise.plans.shop import BRAND, CATEGORY, PRODUCT, Shop
from tillwise.sources.sinks import read_stored, write_curated
from tillwise.sources.tables import read_all_columns
from tillwise.workspace import new_scratch_folder, stage

# Rolling forecast origins, in months before the last complete month.
YEARLY_ORIGINS = (12, 24, 36)


def forecast_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = BRAND,
    horizon: int = 12,
    holdout: int = 12,
) -> DataFrame:
    """Forecast monthly revenue using the model with the lowest holdout RMSE for each key.

    Writes the holdout ``scores`` of all models and the ``forecasts``. Both are partitioned by
    origin, so a rerun overwrites only its own partition and keeps earlier forecasts for comparison.
    """
    output_dir = output_dir or new_scratch_folder(spark, "forecast")
    series = Shop.open(spark, data_dir).series("revenue", keys)
    series = replace(series, observed=stage(series.observed))
    origin = series.calendar.first_day(series.calendar.origin())

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        write_curated(df, f"{output_dir}/{name}", ["origin"])
        stored = read_stored(spark, f"{output_dir}/{name}", df.schema)
        return stored.filter(F.col("origin") == origin)

    errors = forecasting.backtest(series, BASELINE_MODELS, [holdout], holdout)
    ranked = forecasting.mark_best(errors, keys, decimals=4)
    scores = write_and_reload(ranked.withColumn("origin", F.lit(origin)), "scores")
    best_models = scores.filter("is_best").select(
        *keys, "model", F.col("rmse").alias("holdout_rmse")
    )
    forecasts = forecasting.forecast_with_selected_models(
        series, best_models, BASELINE_MODELS, horizon
    )
    columns = *keys, "model", "origin", "period", "h", "yhat", "holdout_rmse"
    return write_and_reload(forecasts.select(*columns), "forecasts")


def forecast_products_auto(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, horizon: int = 6
) -> DataFrame:
    """Forecast monthly units per product with 80% intervals, selecting a method by demand pattern.

    Forecasts from the last month and, as a backtest, from ``horizon`` months earlier. Writes the
    selected ``methods`` with their weights and the ``forecasts``; a rerun overwrites its own origin
    partitions.
    """
    output_dir = output_dir or new_scratch_folder(spark, "product-forecast")
    series = Shop.open(spark, data_dir).series("units", PRODUCT)
    origins = [series.calendar.origin(offset) for offset in (horizon, 0)]
    selected_methods = stage(choose_methods(series, origins, horizon))
    steps = selected_methods.select(*PRODUCT, "origin", "method", F.inline("steps"))
    columns = (
        "period",
        "h",
        F.col("y").cast("bigint"),
        "method",
        "yhat",
        "yhat_low",
        "yhat_high",
    )
    forecasts = steps.select(*PRODUCT, "origin", *columns)
    write_curated(selected_methods.drop("steps"), f"{output_dir}/methods", ["origin"])
    write_curated(forecasts, f"{output_dir}/forecasts", ["origin"])
    return forecasts


def forecast_features(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PRODUCT,
    lags: Sequence[int] = (1, 2, 3, 12),
    windows: Sequence[int] = (3, 12),
) -> DataFrame:
    """Return monthly units with lag, trailing-mean and seasonal features, without data leakage.

    Produces one row per key and month, as training data for models outside this library.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    return forecasting.forecast_features(series, lags, windows)


def time_splits(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BRAND,
    months_back: Sequence[int] = YEARLY_ORIGINS,
    horizon: int = 6,
) -> DataFrame:
    """Split monthly units into train and test sets for each rolling origin.

    Testing on the months after an origin, rather than on a random sample, prevents data leakage.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    splits = forecasting.time_splits(series, months_back, horizon)
    return splits.select(*keys, "origin", "period", "t", "y", "split")


def forecast_naive(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT, horizon: int = 18
) -> DataFrame:
    """Forecast monthly units with the naive (last month) and seasonal naive (last year) models.

    These are the baselines that any other model should outperform.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    return forecasting.forecast(
        series, {"naive": naive, "seasonal_naive": seasonal_naive}, horizon
    )


def forecast_trend_seasonal(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT, horizon: int = 12
) -> DataFrame:
    """Forecast monthly revenue using a linear trend with an intercept for each calendar month.

    Requires two years of history. Forecasts can be negative for a declining series.
    """
    return _forecast_with_model(
        Shop.open(spark, data_dir).series("revenue", keys), trend_seasonal, horizon
    )


def forecast_holt_winters(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BRAND,
    horizon: int = 12,
    alpha: float = 0.3,
    beta: float = 0.1,
    gamma: float = 0.2,
) -> DataFrame:
    """Forecast monthly units using additive Holt-Winters smoothing.

    ``alpha``, ``beta`` and ``gamma`` are the smoothing parameters for level, trend and seasonality.
    Requires two years of history.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    return _forecast_with_model(series, holt_winters(alpha, beta, gamma), horizon)


def forecast_intermittent(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = PRODUCT, horizon: int = 3
) -> DataFrame:
    """Forecast monthly units as a demand rate, for products with intermittent demand.

    The rate is constant over the horizon, and decays towards 0 for a product that has stopped
    selling.
    """
    return _forecast_with_model(
        Shop.open(spark, data_dir).series("units", keys), demand_rate(), horizon
    )


def forecast_daily_units(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = CATEGORY,
    horizon: int = 56,
) -> DataFrame:
    """Forecast daily units from weekday, yearly seasonality and planned promotions.

    Intended for short-term staffing and inventory planning. Requires two years of history.
    """
    series = Shop.open(spark, data_dir).series("units", keys, DAY)
    calendar = series.calendar
    date_range = Coverage(
        calendar.start, calendar.first_day(calendar.origin() + horizon)
    )
    is_promoted = promoted_days(
        read_all_columns(spark, data_dir, "promotions"), date_range
    )
    return _forecast_with_model(series, daily_regression(is_promoted), horizon)


def tune_holt_winters(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BRAND,
    grid: Sequence[float] = SMOOTHING_GRID,
) -> DataFrame:
    """Grid-search the smoothing parameters that best predict each key's units one month ahead.

    Evaluates every combination from ``grid``; ``sse`` is the best one's sum of squared errors.
    """
    return forecasting.tune_holt_winters(
        Shop.open(spark, data_dir).series("units", keys), grid
    )


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = BRAND,
    horizon: int = 6,
    confidence: float = 0.8,
) -> DataFrame:
    """Return the naive forecast of monthly units with empirical prediction intervals.

    Intervals are estimated from past forecast errors without assuming a distribution, and are null
    when fewer than twelve errors are available.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    intervals = forecasting.naive_intervals(series, horizon, confidence)
    return intervals.select(
        *keys, "origin", "period", "h", "n", "yhat", "yhat_low", "yhat_high"
    )


def forecast_top_down(
    spark: SparkSession, data_dir: str, horizon: int = 6, recent_months: int = 12
) -> DataFrame:
    """Forecast units per category and allocate them to products by share of recent units.

    Individual products are too noisy to forecast well, and top-down allocation ensures that their
    forecasts sum to the category total.
    """
    shop = Shop.open(spark, data_dir)
    series = shop.series("units", CATEGORY)
    months = series.calendar
    start, end = (
        months.first_day(max(months.length - offset, 0))
        for offset in (recent_months, 0)
    )
    recent = shop.sliced(start, end).totals(["product_id", "category"], ["units"])
    weights = recent.filter(F.col("product_id").isNotNull()).withColumnRenamed(
        "units", "weight"
    )
    category_forecasts = _forecast_with_model(series, trend_seasonal, horizon)
    allocated = forecasting.allocate_top_down(category_forecasts, weights, CATEGORY)
    category_yhat = F.col("group_yhat").alias("category_yhat")
    return allocated.select(
        "product_id", "category", "period", "h", "share", category_yhat, "yhat"
    )


def backtest(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = PRODUCT,
    months_back: Sequence[int] = YEARLY_ORIGINS,
    horizon: int = 12,
) -> DataFrame:
    """Backtest the three baseline models on monthly units, refitting at each rolling origin.

    Returns one row per key and model, with errors aggregated across origins. The model with the
    lowest ``rmse`` is flagged as best.
    """
    series = Shop.open(spark, data_dir).series("units", keys)
    scores = forecasting.backtest(series, BASELINE_MODELS, months_back, horizon)
    return forecasting.mark_best(
        scores.select(*keys, "model", "mae", "rmse", "bias", "wape"), keys
    )


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the planners' demand plans against actual units sold.

    Plans are deduplicated to the latest submission, and only complete months are evaluated.
    """
    shop = Shop.open(spark, data_dir)
    raw_plans = read_all_columns(spark, data_dir, "demand_plans")
    dedup_keys = "product_id", "planner", "origin_month", "target_month"
    latest = deduplicate(raw_plans, dedup_keys, ["plan_id"])
    month = MONTH.start("target_month")
    planned_units = F.col("planned_units")
    plans = latest.filter(
        planned_units.isNotNull() & shop.coverage.holds(MONTH, month)
    ).select(
        "product_id", "planner", month.alias("period"), planned_units.alias("yhat")
    )
    actuals = shop.totals(
        ["product_id", "period"], ["units"], period=MONTH.start("order_date")
    )
    joined = plans.join(actuals, ["product_id", "period"], "left").withColumn(
        "y", coalesce_zero("units")
    )
    return forecasting.error_metrics(joined, ["product_id", "planner"])


def _forecast_with_model(series: Series, model: Forecaster, horizon: int) -> DataFrame:
    return forecasting.forecast(series, {"only": model}, horizon).drop("model")
