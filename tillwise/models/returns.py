"""Return probability of order lines, based on information available at order time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import safe_divide
from tillwise.operators.joins import aggregate, lookup
from tillwise.workspace import stage

_COUNT_AGGREGATIONS = {"lines": F.sum, "returns": F.sum}


def with_return_probability(
    lines: DataFrame, outcomes: DataFrame, hierarchy: Sequence[str]
) -> DataFrame:
    """Add ``probability``, estimated from historical ``lines`` and ``returns`` per leaf group.

    Uses a hierarchical beta-binomial model. From the top level down, each group's return rate is
    shrunk towards its parent's. Shrinkage is stronger for groups with fewer lines and for levels
    with less overdispersion. Lines in an unseen group fall back to the rate of the nearest observed
    ancestor. The probability is null if there are no outcomes.
    """
    outcomes = stage(outcomes)
    (global_rate,) = outcomes.agg(safe_divide(F.sum("returns"), F.sum("lines"))).first()
    prior = F.lit(global_rate).cast("double").alias("probability")
    lines = lines.select("*", prior)
    rates = outcomes.sparkSession.range(1).select(prior)
    for depth in range(1, len(hierarchy) + 1):
        keys = list(hierarchy[:depth])
        groups = lookup(
            aggregate(outcomes, keys, _COUNT_AGGREGATIONS),
            rates,
            keys[:-1],
            match_nulls=True,
        )
        rates = stage(_shrink_rates(groups).select(*keys, "probability"))
        joined = lookup(lines, rates.toDF(*keys, "_own"), keys, match_nulls=True)
        lines = joined.withColumn(
            "probability", F.coalesce("_own", "probability")
        ).drop("_own")
    return lines


def _shrink_rates(groups: DataFrame) -> DataFrame:
    """Update ``probability`` by blending the parent's rate with each group's observed rate."""
    n, prior = F.col("lines"), F.col("probability")
    deviation = F.col("returns") / n - prior
    overdispersion = safe_divide(n * deviation * deviation, prior * (1 - prior)) - 1
    # Method-of-moments estimate of the intraclass correlation.
    (estimate,) = groups.agg(safe_divide(F.sum(overdispersion), F.sum(n - 1))).first()
    correlation = min(max(estimate or 0.0, 0.0), 1.0)
    weight = n * correlation / (1 + (n - 1) * correlation)
    rate = F.least(F.greatest(prior + weight * deviation, F.lit(0.0)), F.lit(1.0))
    return groups.withColumn("probability", rate)
