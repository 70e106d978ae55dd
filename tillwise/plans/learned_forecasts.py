"""Jobs that forecast monthly units with models pooled over all series.

Each fit runs on ``partitions`` tasks; increase it for many series, such as one per product.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.models import DEFAULT_SEED
from tillwise.models.concurrency import map_concurrently
from tillwise.models.launches import forecast_launches, with_launch_units
from tillwise.models.pooled import (
    TRAINING_PARTITIONS,
    Examples,
    Learner,
    PooledModel,
    boosted,
    forest,
    linear_learner,
)
from tillwise.operators.forecasting import error_metrics, mark_best
from tillwise.plans.shop import BRAND, Shop
from tillwise.sources.sinks import read_stored, write_curated, write_table
from tillwise.workspace import new_scratch_folder, materialize

# Minimum number of complete months required to train a pooled model.
MIN_MONTHS = 36


def train_models(
    examples: Examples,
    learner: Learner,
    origins: Sequence[int],
    model_dir: str,
    partitions: int = TRAINING_PARTITIONS,
) -> None:
    """Train a model for each origin and save it in ``model_dir`` under the origin's date."""
    spark = examples.rows.sparkSession

    def train_and_save(origin: int) -> None:
        model = PooledModel.train(examples, learner, origin, partitions)
        model.save(spark, f"{model_dir}/{examples.calendar.first_day(origin)}")

    map_concurrently(spark, train_and_save, origins)


def forecast_from_saved(
    examples: Examples, learner: Learner, origins: Sequence[int], model_dir: str
) -> DataFrame:
    """Forecast from each origin with the model that :func:`train_models` saved for it."""
    spark = examples.rows.sparkSession
    horizon = len(examples.steps)

    def load_and_forecast(origin: int) -> DataFrame:
        path = f"{model_dir}/{examples.calendar.first_day(origin)}"
        return PooledModel.load(spark, path, learner, horizon).forecast(
            examples, [origin]
        )

    return union_by_name(map_concurrently(spark, load_and_forecast, origins))


def forecast_ml(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = BRAND,
    horizon: int = 3,
    seed: int = DEFAULT_SEED,
    train: bool = True,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Forecast with boosted trees from the last month, and backtest ``horizon`` months earlier.

    Saves the ``models``, reloads them to forecast, and writes the ``forecasts`` partitioned by
    origin. If ``train`` is false, reuses the models saved in ``output_dir`` by an earlier run.
    """
    output_dir = output_dir or new_scratch_folder(spark, "boosted-forecast")
    examples = _load_examples(spark, data_dir, keys, horizon)
    origins = [examples.calendar.origin(offset) for offset in (horizon, 0)]
    forecasts = _saved_forecasts(
        examples, boosted(seed), origins, output_dir, train, partitions
    )
    output = forecasts.drop("yhat_naive")
    write_curated(output, f"{output_dir}/forecasts", ["origin"])
    stored = read_stored(spark, f"{output_dir}/forecasts", output.schema)
    return stored.filter(
        F.col("origin").isin([examples.calendar.first_day(t) for t in origins])
    )


def forecast_ml_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = BRAND,
    horizon: int = 3,
    train: bool = True,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Forecast from the last month with pooled least squares, using the saved ``models``.

    Pooling lets short or noisy series benefit from the other series' data. If ``train`` is false,
    reuses the models saved in ``output_dir`` by an earlier run.
    """
    output_dir = output_dir or new_scratch_folder(spark, "linear-forecast")
    examples = _load_examples(spark, data_dir, keys, horizon)
    origins = [examples.calendar.origin()]
    forecasts = _saved_forecasts(
        examples, linear_learner(), origins, output_dir, train, partitions
    )
    return forecasts.drop("y", "yhat_naive")


def backtest_ml(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = BRAND,
    months_back: Sequence[int] = (12, 24),
    horizon: int = 3,
    seed: int = DEFAULT_SEED,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Backtest a random forest at rolling origins, alongside the naive baseline and actuals.

    Writes both models' ``scores`` per key and flags the better one. Returns no rows if there is
    insufficient history.
    """
    output_dir = output_dir or new_scratch_folder(spark, "forest-backtest")
    examples = _load_examples(spark, data_dir, keys, horizon)

    def run_fold(origin: int) -> DataFrame:
        model = PooledModel.train(examples, forest(seed), origin, partitions)
        return model.forecast(examples, [origin])

    fold_results = [examples.without_forecasts([])]
    if examples.calendar.length - max(months_back) >= MIN_MONTHS:
        fold_results = map_concurrently(
            spark, run_fold, map(examples.calendar.origin, months_back)
        )
    forecasts = union_by_name(fold_results).withColumnRenamed("yhat", "yhat_forest")

    prediction_columns = [
        F.col(f"yhat_{model}").alias(model) for model in ("forest", "naive")
    ]
    unpivoted = forecasts.unpivot([*keys, "y"], prediction_columns, "model", "yhat")
    errors = error_metrics(unpivoted, [*keys, "model"])
    write_table(mark_best(errors, keys), f"{output_dir}/scores")
    return forecasts


def tune_forecast_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keys: Sequence[str] = BRAND,
    depths: Sequence[int] = (3, 6, 9),
    holdout: int = 12,
    seed: int = DEFAULT_SEED,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Evaluate random forest depths on one-step-ahead holdout forecasts and flag the best.

    The best depth is then refitted on all months and saved in ``models``. Returns no rows if there
    is insufficient history.
    """
    output_dir = output_dir or new_scratch_folder(spark, "forest-tuning")
    examples = _load_examples(spark, data_dir, keys, horizon=1)
    train_origin = examples.calendar.origin(holdout)
    last_origin = examples.calendar.origin()

    def run_trial(depth: int) -> DataFrame:
        forecasts = examples.without_forecasts([])
        if examples.calendar.length - holdout >= MIN_MONTHS:
            model = PooledModel.train(
                examples, forest(seed, depth), train_origin, partitions
            )
            forecasts = model.forecast(examples, range(train_origin, last_origin))
        return forecasts.withColumn("max_depth", F.lit(depth))

    trials = union_by_name(map_concurrently(spark, run_trial, depths))
    scores = materialize(
        trials.groupBy("max_depth").agg(
            F.count("*").alias("n"),
            F.avg(F.abs(F.col("yhat") - F.col("y"))).alias("mae"),
            F.avg(F.abs(F.col("yhat_naive") - F.col("y"))).alias("naive_mae"),
        )
    )
    (best_depth,) = scores.agg(
        F.min_by("max_depth", F.struct("mae", "max_depth"))
    ).first()
    if best_depth is not None:
        train_models(
            examples,
            forest(seed, best_depth),
            [last_origin],
            f"{output_dir}/models",
            partitions,
        )
    return scores.withColumn("is_best", F.col("max_depth") == best_depth)


def forecast_new_products(
    spark: SparkSession, data_dir: str, days: int = 90, holdout_days: int = 365
) -> DataFrame:
    """Forecast each new product's units over its first ``days``, based on earlier launches.

    Products are new if they launch during or after the last ``holdout_days`` of the data. Sales
    from that period are not used to compute ``yhat``. ``y`` is the actual units sold, available
    once the launch window is complete.
    """
    shop = Shop.open(spark, data_dir)
    sales = shop.sales("product_id", "order_date", "launch_date", "units")
    catalog = shop.table(
        "products", "product_id", "launch_date", "category", "list_price"
    )
    cutoff = shop.coverage.last - timedelta(days=holdout_days)
    return forecast_launches(
        with_launch_units(sales, catalog, shop.coverage, days), cutoff, days
    )


def _load_examples(
    spark: SparkSession, data_dir: str, keys: Sequence[str], horizon: int
) -> Examples:
    return Examples.of(Shop.open(spark, data_dir).series("units", keys), horizon)


def _saved_forecasts(
    examples: Examples,
    learner: Learner,
    origins: Sequence[int],
    output_dir: str,
    train: bool,
    partitions: int,
) -> DataFrame:
    if examples.calendar.length < MIN_MONTHS:
        return examples.without_forecasts(origins)
    if train:
        train_models(examples, learner, origins, f"{output_dir}/models", partitions)
    return forecast_from_saved(examples, learner, origins, f"{output_dir}/models")
