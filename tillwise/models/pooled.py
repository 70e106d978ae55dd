"""Forecasts from pooled regression models trained across many monthly series.

Uses direct multi-step forecasting: one model per step, with no forecast fed back as an input.
Each model is trained only on targets up to its forecast origin.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
    RegressionModel,
    Regressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.frames import union_by_name
from tillwise.functions.calendar import Calendar
from tillwise.models.concurrency import map_concurrently
from tillwise.operators.forecasting import forecast_features
from tillwise.operators.series import Series
from tillwise.workspace import materialize, stage

# Index of the first month with enough history for all features.
WARM_UP_PERIODS = 12

# Trees sample per partition, so the partition count is configured rather than derived from the
# data. Allow one partition per few hundred thousand rows (months summed over all series).
TRAINING_PARTITIONS = 4

_LAGS = (1, 2, 3, 10, 11, 12)
_WINDOWS = (3, 12)
_SEASON_TERMS = ("season_sin", "season_cos")
_LINEAR_FEATURES = ("lag_1", "lag_2", "lag_3", "lag_12", "mean_12", *_SEASON_TERMS)


@dataclass(frozen=True)
class Examples:
    """Lagged features and multi-step targets for each series and month ``t``.

    ``target_<h>`` is the value of month ``t + h - 1``, or null past the end of the calendar. An
    extra row for the month after the calendar is used to forecast future periods. ``first_seen`` is
    the month in which the series first appeared.
    """

    rows: DataFrame
    keys: Sequence[str]
    calendar: Calendar
    steps: range

    @classmethod
    def of(cls, series: Series, horizon: int) -> "Examples":
        """Build and stage the examples once for reuse across origins and learners."""
        calendar = series.calendar
        steps = range(1, horizon + 1)
        extended_calendar = replace(calendar, length=calendar.length + 1)
        extended = replace(series.with_first_seen(), calendar=extended_calendar)
        actual = F.when(F.col("t") < calendar.length, F.col("y"))
        targets = {
            f"target_{h}": F.lead(actual, h - 1).over(extended.in_time) for h in steps
        }
        df = forecast_features(extended, _LAGS, _WINDOWS).withColumns(targets).drop("y")
        return cls(stage(df), series.keys, calendar, steps)

    def at(self, origins: Sequence[int]) -> DataFrame:
        """Return the rows whose features are computed as of one of the given origins."""
        return self.rows.filter(
            F.col("t").isin([origin + 1 for origin in origins if origin >= 0])
        )

    def forecast_table(self, df: DataFrame, forecasts: Sequence[Column]) -> DataFrame:
        """Unpivot to one row per step, with the actual ``y``, naive baseline and forecast."""
        steps = [
            F.struct(
                F.lit(h).alias("h"), F.col(f"target_{h}").alias("y"), yhat.alias("yhat")
            )
            for h, yhat in zip(self.steps, forecasts, strict=True)
        ]
        return df.select(*self.keys, "t", "lag_1", F.inline(F.array(*steps))).select(
            *self.keys,
            self.calendar.period(F.col("t") - 1).alias("origin"),
            self.calendar.period(F.col("t") - 1 + F.col("h")).alias("period"),
            F.col("h").cast("bigint"),
            "y",
            F.col("lag_1").cast("double").alias("yhat_naive"),
            "yhat",
        )

    def without_forecasts(self, origins: Sequence[int]) -> DataFrame:
        """Return the forecast table with null forecasts, for series too short to train on."""
        dfs = [self.at(origins), *(self._before_start(t) for t in origins if t < 0)]
        null_forecasts = [F.lit(None).cast("double") for _ in self.steps]
        table = self.forecast_table(union_by_name(dfs), null_forecasts)
        return table.filter(F.lit(self.calendar.length > 0))

    def _before_start(self, origin: int) -> DataFrame:
        """Build rows for an origin before the first month; later steps may still have a target."""
        t = origin + 1
        targets = [
            F.col(f"target_{h + t}").alias(f"target_{h}")
            for h in self.steps
            if h + t > 0
        ]
        return self.rows.filter(F.col("t") == 0).select(
            *self.keys, F.lit(t).alias("t"), *targets
        )


@dataclass(frozen=True)
class Learner:
    """An MLlib regressor with its feature and target preprocessing.

    Trees cannot extrapolate beyond their training range, and series differ in scale by orders of
    magnitude. A ``relative`` learner therefore predicts the change from the recent level, divided
    by the series' scale. Larger series get higher sample weights because they are less noisy.
    """

    regressor: Regressor
    model_type: type
    relative: bool

    @property
    def level(self) -> Column:
        """The baseline subtracted when normalizing features and targets."""
        return (F.col("lag_1") + F.col("mean_3")) / 2 if self.relative else F.lit(0.0)

    @property
    def scale(self) -> Column:
        """The divisor used when normalizing features and targets."""
        return (
            F.greatest(F.abs("mean_3"), F.abs("mean_12")) + 1
            if self.relative
            else F.lit(1.0)
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector."""
        inputs = [F.col(name) for name in _LINEAR_FEATURES]
        if self.relative:
            history_cols = [
                F.col(name) for name in (*(f"lag_{n}" for n in _LAGS), "mean_12")
            ]
            inputs = [(value - self.level) / self.scale for value in history_cols]
            inputs += [F.log(self.scale), *map(F.col, _SEASON_TERMS)]
        input_cols = {
            f"_input_{position}": column for position, column in enumerate(inputs)
        }
        assembler = VectorAssembler(inputCols=list(input_cols), outputCol="features")
        return assembler.transform(df.withColumns(input_cols)).drop(*input_cols)


def linear_learner() -> Learner:
    """Create an ordinary least squares learner that uses unscaled values."""
    regressor = LinearRegression(
        solver="normal", regParam=0.0, maxIter=10_000, tol=1e-15
    )
    return Learner(regressor, LinearRegressionModel, relative=False)


def forest(seed: int, max_depth: int = 6, trees: int = 12) -> Learner:
    """Create a random forest learner."""
    regressor = RandomForestRegressor(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.6",
        minInstancesPerNode=3,
        weightCol="weight",
        seed=seed,
    )
    return Learner(regressor, RandomForestRegressionModel, relative=True)


def boosted(seed: int, max_depth: int = 3, trees: int = 10) -> Learner:
    """Create a GBT learner with shallow trees and large leaves to avoid overfitting to spikes."""
    regressor = GBTRegressor(
        maxIter=trees,
        maxDepth=max_depth,
        stepSize=0.2,
        minWeightFractionPerNode=0.03,
        weightCol="weight",
        seed=seed,
    )
    return Learner(regressor, GBTRegressionModel, relative=True)


@dataclass(frozen=True)
class PooledModel:
    """One fitted regression model per forecast step."""

    learner: Learner
    models: Sequence[RegressionModel]

    @classmethod
    def train(
        cls,
        examples: Examples,
        learner: Learner,
        origin: int,
        num_partitions: int = TRAINING_PARTITIONS,
    ) -> "PooledModel":
        """Fit on all targets up to month index ``origin``, across all series seen by then."""
        train_df = _prepare_training_data(examples, learner, origin, num_partitions)

        def fit_step(h: int) -> RegressionModel:
            step_df = train_df.filter(F.col("t") + h - 1 <= origin)
            return learner.regressor.copy().fit(
                step_df.withColumnRenamed(f"label_{h}", "label")
            )

        return cls(
            learner, map_concurrently(train_df.sparkSession, fit_step, examples.steps)
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, learner: Learner, horizon: int
    ) -> "PooledModel":
        """Load the models written by :meth:`save` for the same type of learner."""
        paths = [f"{model_dir}/step_{h}" for h in range(1, horizon + 1)]
        return cls(learner, map_concurrently(spark, learner.model_type.load, paths))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the models to ``model_dir``, overwriting existing ones."""

        def save_step(h: int) -> None:
            self.models[h - 1].write().overwrite().save(f"{model_dir}/step_{h}")

        map_concurrently(spark, save_step, range(1, len(self.models) + 1))

    def forecast(self, examples: Examples, origins: Sequence[int]) -> DataFrame:
        """Forecast every series from each origin; see :meth:`Examples.forecast_table`."""
        df = self.learner.with_features(examples.at(origins))
        forecasts = []
        for h, model in zip(examples.steps, self.models, strict=True):
            df = model.transform(df).withColumnRenamed("prediction", f"prediction_{h}")
            forecasts.append(
                self.learner.level + self.learner.scale * F.col(f"prediction_{h}")
            )
        return examples.forecast_table(df, forecasts)


def _prepare_training_data(
    examples: Examples, learner: Learner, origin: int, num_partitions: int
) -> DataFrame:
    """Return rows up to ``origin``, partitioned and sorted so later data cannot affect sampling."""
    is_training_row = F.col("t").between(WARM_UP_PERIODS, origin) & (
        F.col("first_seen") <= origin
    )
    row_keys = *examples.keys, "t"
    df = examples.rows.filter(is_training_row)
    sorted_df = df.repartition(num_partitions, *row_keys).sortWithinPartitions(
        *row_keys
    )
    labels = [
        ((F.col(f"target_{h}") - learner.level) / learner.scale).alias(f"label_{h}")
        for h in examples.steps
    ]
    weight = learner.scale.alias("weight")
    return materialize(
        learner.with_features(sorted_df).select("t", "features", weight, *labels)
    )
