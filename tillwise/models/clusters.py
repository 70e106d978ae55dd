"""K-means clustering of customers and seasonal profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.customers import RFM_MEASURES
from tillwise.operators.series import Series
from tillwise.operators.trends import seasonal_index
from tillwise.workspace import materialize, stage

_MAX_ITERATIONS = 200
_RESTARTS = 10


def segment_customers(customers: DataFrame, k: int, seed: int) -> DataFrame:
    """Cluster customers by standardized recency, orders and revenue, and add ``segment_no``.

    Segments are numbered from 1 in ascending order of mean revenue.
    """
    customers = stage(customers)
    measures = [F.col(name).cast("double") for name in RFM_MEASURES]
    moments = customers.agg(
        *[F.struct(F.avg(m), F.stddev_samp(m)) for m in measures]
    ).first()
    standardized = [
        (measure - mean) / stddev if stddev else F.lit(0.0)
        for measure, (mean, stddev) in zip(measures, moments)
    ]
    order_by = [F.avg("revenue"), F.min("customer_id")]
    return assign_clusters(
        customers, F.array(*standardized), k, seed, order_by, "segment_no"
    )


def cluster_season_profiles(series: Series, k: int, seed: int) -> DataFrame:
    """Cluster series by seasonal index and return the keys, ``peak_position`` and ``cluster_no``.

    Series without a full season or a positive mean have no profile and are excluded. Clusters are
    numbered from 1 in descending order of size.
    """
    by_position = F.sort_array(
        F.collect_list(F.struct("position", "seasonal_index", "mean_y"))
    )
    seasons = (
        seasonal_index(series).groupBy(*series.keys).agg(by_position.alias("season"))
    )
    profile = F.col("season.seasonal_index")
    peak = F.array_position(profile, F.array_max(profile)).cast("int")
    # The peak index is at least 1, so the mean at that position has the sign of the overall mean.
    is_positive = F.get("season.mean_y", peak - 1) > 0
    valid = seasons.filter(
        (F.size("season") == series.calendar.grain.season) & is_positive
    )
    profiles = valid.select(
        *series.keys, peak.alias("peak_position"), profile.alias("profile")
    )
    order_by = [-F.count("*"), F.min("profile")]
    points = materialize(profiles)
    clustered = assign_clusters(
        points, F.col("profile"), k, seed, order_by, "cluster_no"
    )
    return clustered.drop("profile")


def assign_clusters(
    df: DataFrame,
    features: Column,
    k: int,
    seed: int,
    order_by: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add each row's cluster as ``output_col``, numbered from 1 by the ``order_by`` aggregates.

    Produces ``k`` non-empty clusters, unless there are fewer than ``k`` distinct points.
    """
    if df.isEmpty():
        return df.withColumn(output_col, F.lit(None).cast("int"))
    points = df.withColumn("features", array_to_vector(features))
    assigned = _fit_kmeans(points.select("features"), k, seed).transform(points)
    ranked = (
        assigned.groupBy("prediction")
        .agg(F.struct(*order_by).alias("place"))
        .orderBy("place")
    )
    cluster_ids = F.lit([row.prediction for row in ranked.take(k)])
    cluster_no = F.array_position(cluster_ids, F.col("prediction")).cast("int")
    return assigned.select(*df.columns, cluster_no.alias(output_col))


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> KMeansModel:
    # The block solver fails when initialized with fewer than k centroids.
    kmeans = KMeans(k=k, seed=seed, maxIter=_MAX_ITERATIONS, solver="row")
    model = kmeans.fit(points)
    if _count_nonempty_clusters(model) == k:
        return model

    # Duplicates or outliers can leave the default initialization with too few centroids.
    # Sampling the initial centroids from deduplicated points avoids this.
    distinct_points = materialize(points.groupBy("features").count())
    expected_k = min(k, distinct_points.count())
    kmeans.setParams(initMode="random", weightCol="count")
    for attempt in range(_RESTARTS):
        model = kmeans.setSeed(seed + attempt).fit(distinct_points)
        if _count_nonempty_clusters(model) == expected_k:
            return model
    raise RuntimeError(
        f"k-means left one of {expected_k} clusters empty in {_RESTARTS} restarts"
    )


def _count_nonempty_clusters(model: KMeansModel) -> int:
    return sum(size > 0 for size in model.summary.clusterSizes)
