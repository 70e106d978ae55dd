"""Repeat purchase propensity model."""

import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.customers import filter_known_customers
from tillwise.workspace import materialize

_log = logging.getLogger(__name__)

_TRAINING_SNAPSHOTS = 4
_DAYS_PER_YEAR = 365


def predict_repeat_purchase(
    sales: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Predict the ``probability`` of a repeat purchase for each customer seen by ``cutoff``.

    Trains a logistic regression on earlier customer snapshots whose outcome windows end by the
    cutoff. Snapshots are spread across the seasons, or across the available history if shorter.
    Sales after the cutoff are used only to populate ``bought_again`` for evaluation.

    If the training data does not contain both classes, logs a warning and falls back to a
    heuristic that decays with the time since the last purchase.
    """
    first_day = min(sales.agg(F.min("order_date")).first()[0] or cutoff, cutoff)
    snapshot_dates = [
        cutoff - timedelta(offset)
        for offset in _snapshot_offsets(cutoff - first_day, horizon_days)
    ]
    snapshots = materialize(
        _build_customer_snapshots(sales, snapshot_dates, cutoff, horizon_days)
    )
    examples = snapshots.withColumn(
        "features", _build_features(first_day, horizon_days)
    )
    train_df, scoring_df = (
        examples.filter(c) for c in (F.col("as_of") < cutoff, F.col("as_of") == cutoff)
    )

    if train_df.select("bought_again").distinct().count() == 2:
        labelled = train_df.withColumn("label", F.col("bought_again").cast("double"))
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(labelled)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        _log.warning(
            "the sales up to %s do not show both outcomes; nothing was learned", cutoff
        )
        probability = horizon_days / (F.col("recency_days") + 2 * horizon_days)
    columns = "customer_id", "recency_days", "bought_again"
    return scoring_df.select(*columns, probability.alias("probability"))


def _snapshot_offsets(history: timedelta, horizon_days: int) -> list[int]:
    """Return the snapshot offsets in days before the cutoff, including 0 for the cutoff itself."""
    min_offset = min(horizon_days, history.days // 4)
    seasonal_span = _DAYS_PER_YEAR * (_TRAINING_SNAPSHOTS - 1) // _TRAINING_SNAPSHOTS
    span = min(horizon_days + seasonal_span, history.days * 2 // 3) - min_offset
    return sorted(
        {
            0,
            *(
                min_offset + span * k // (_TRAINING_SNAPSHOTS - 1)
                for k in range(_TRAINING_SNAPSHOTS)
            ),
        }
    )


def _build_features(first_day: date, horizon_days: int) -> Column:
    """Build the feature vector.

    Purchase rates are per outcome window, so snapshots with different history lengths are
    comparable.
    """
    window_days = F.col("window_days")
    observed_days = F.datediff("as_of", F.lit(first_day)) + 1

    def log_rate(count_col: str, days: int) -> Column:
        return F.log1p(
            F.col(count_col) * window_days / F.least(observed_days, F.lit(days))
        )

    features = F.array(
        F.sqrt(F.col("recency_days") / window_days),
        F.col("tenure_days") / observed_days,
        F.log(F.col("buying_days") * window_days / observed_days),
        log_rate("recent_days", horizon_days),
        log_rate("last_year_days", _DAYS_PER_YEAR),
        F.log1p("buying_days"),
    )
    return array_to_vector(features)


def _build_customer_snapshots(
    sales: DataFrame, snapshot_dates: Sequence[date], cutoff: date, horizon_days: int
) -> DataFrame:
    """Aggregate purchase history and outcome for each ``as_of`` date and customer seen by then.

    The outcome window, ``window_days``, is the horizon, truncated at the cutoff for training
    snapshots.
    """
    purchase_dates = (
        filter_known_customers(sales).select("customer_id", "order_date").distinct()
    )
    days_ago = F.datediff("as_of", "order_date")
    purchase_age = F.when(days_ago >= 0, days_ago)
    window_days = F.least(
        F.nullifzero(F.datediff(F.lit(cutoff), "as_of")), F.lit(horizon_days)
    )
    return (
        purchase_dates.repartition("customer_id")
        .withColumn("as_of", F.explode(F.lit(list(snapshot_dates))))
        .groupBy("customer_id", "as_of")
        .agg(
            F.min(purchase_age).alias("recency_days"),
            F.max(purchase_age).alias("tenure_days"),
            F.count(purchase_age).alias("buying_days"),
            F.count_if(purchase_age < horizon_days).alias("recent_days"),
            F.count_if(purchase_age < _DAYS_PER_YEAR).alias("last_year_days"),
            F.bool_or(days_ago.between(-window_days, -1)).alias("bought_again"),
        )
        .filter(F.col("buying_days") > 0)
        .withColumn("window_days", window_days)
    )
