import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_matches_sql,
    row_counts,
    brand_histories,
    column,
    run_sql,
)
from tests.shops import line, month
from tillwise.models import clusters, importance
from tillwise.models.importance import feature_importance
from tillwise.models.repeat_purchase import predict_repeat_purchase
from tillwise.plans import customers_sql, insights
from tillwise.plans.shop import Shop


def nearest_centroid_accuracy(points, labels):
    cluster_ids = np.unique(labels)
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    nearest = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    return (cluster_ids[nearest] == labels).mean()


def area_under_roc(scores, labels):
    num_pos, num_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - num_pos * (num_pos + 1) / 2) / (
        num_pos * num_neg
    )


@pytest.mark.parametrize("name", ["medium_shop", "odd_shop"])
def test_customers_are_assigned_to_nearest_centroid(spark, request, name):
    shop = request.getfixturevalue(name)
    segments_df = insights.segment_customers(spark, shop)
    assert_matches_sql(segments_df.drop("segment_no"), shop, customers_sql.RFM_MEASURES)
    pdf = segments_df.drop("customer_id").toPandas().astype(float)
    mean_revenue = pdf.groupby("segment_no").revenue.mean()
    assert (
        list(mean_revenue.index) == [1, 2, 3, 4, 5]
        and mean_revenue.is_monotonic_increasing
    )
    features = pdf.drop(columns="segment_no")
    scaled_features = ((features - features.mean()) / features.std()).to_numpy()
    assert nearest_centroid_accuracy(scaled_features, pdf.segment_no.to_numpy()) >= 0.98


@pytest.mark.parametrize(
    "revenues", [[5], [900, 5, 5, 70] * 9, [0] * 500 + [1, 10**3, 10**6, 10**9]]
)
def test_up_to_k_distinct_customer_profiles_get_separate_segments(spark, revenues):
    rows = [
        (customer_id, 3, 1, revenue) for customer_id, revenue in enumerate(revenues)
    ]
    customers_df = spark.createDataFrame(
        rows, ["customer_id", "recency_days", "orders", "revenue"]
    )
    segments = column(
        clusters.segment_customers(customers_df, 5, seed=1), "segment_no", "customer_id"
    )
    assert segments == [
        sorted(set(revenues)).index(revenue) + 1 for revenue in revenues
    ]


def test_brands_with_same_seasonal_peak_share_cluster(spark, monthly_shop):
    def make_sales(peak_month, scale):
        return [scale * (7 if t % 12 + 1 in (peak_month, 12) else 1) for t in range(30)]

    values = {
        "a": make_sales(3, 1),
        "b": make_sales(3, 49),
        "c": make_sales(3, 5),
        "d": make_sales(10, 2),
    }
    shop = monthly_shop(values | {"refunds": make_sales(5, -1), "unsold": [0] * 30})
    rows = sorted(row_counts(insights.cluster_season_profiles(spark, shop)))
    assert rows == [("a", 3, 1), ("b", 3, 1), ("c", 3, 1), ("d", 10, 2)]


def test_brands_are_assigned_to_nearest_centroid(spark, medium_shop):
    histories = brand_histories(medium_shop, "units")
    rows = insights.cluster_season_profiles(spark, medium_shop).collect()
    means = np.array(
        [[histories[row.brand][m::12].mean() for m in range(12)] for row in rows]
    )
    labels = np.array([row.cluster_no for row in rows])
    cluster_sizes = list(np.bincount(labels)[1:])
    assert len(cluster_sizes) == 4 and cluster_sizes == sorted(
        cluster_sizes, reverse=True
    )
    assert [row.peak_month for row in rows] == list(means.argmax(axis=1) + 1)
    assert (
        nearest_centroid_accuracy(means / means.mean(axis=1, keepdims=True), labels)
        >= 0.95
    )


def test_predictive_feature_has_highest_importance(spark):
    df = spark.range(600).select(
        (F.col("id") % 7).alias("noise"),
        F.nullif(F.col("id") % 5, F.lit(4)).alias("source"),
        F.lit(1).alias("constant"),
        (F.col("id") % 5 * 3).alias("target"),
    )
    ranked = feature_importance(
        df, ["noise", "source", "constant"], "target", seed=1
    ).collect()
    assert ranked == [
        ("source", 1, 1, 480),
        ("constant", 0, 2, 480),
        ("noise", 0, 3, 480),
    ]
    constant_target_df = feature_importance(df, ["noise", "source"], "constant", seed=1)
    assert column(constant_target_df, "importance", "rank_no") == [0, 0]


def test_random_forest_trains_on_all_rows_in_bounded_partitions(spark, monkeypatch):
    def spy_fit(estimator, train_df):
        partition_sizes.append(
            [
                size
                for _, size in train_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return original_fit(estimator, train_df)

    original_fit = importance.RandomForestRegressor.fit
    partition_sizes = []
    monkeypatch.setattr(importance.RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(importance, "ROWS_PER_TASK", 500)
    df = spark.range(0, 6000, 1, 1).selectExpr("id % 7 AS weak", "id % 5 AS strong")
    df = df.withColumn("target", F.col("weak") + 9 * F.col("strong"))
    first_df, rerun_df = (
        feature_importance(df, ["weak", "strong"], "target", seed=1) for _ in range(2)
    )
    assert sum(partition_sizes[0]) == 6000 and max(partition_sizes[0]) < 600
    assert column(first_df, "feature", "rank_no") == ["strong", "weak"]
    assert row_counts(first_df) == row_counts(rerun_df)


def test_top_sales_drivers_are_discount_price_and_business_flag(spark, medium_shop):
    ranked = insights.sales_drivers(spark, medium_shop).orderBy("rank_no").collect()
    assert {row.feature for row in ranked[:3]} == {
        "discount",
        "list_price",
        "is_business",
    }
    assert sum(row.importance for row in ranked) == pytest.approx(1)


def test_repeat_purchase_auc_and_calibration_on_holdout(spark, medium_shop):
    predictions_df = insights.predict_repeat_purchase(spark, medium_shop)
    expected_sql = """
        SELECT customer_id,
               CAST(cutoff - max(order_date) FILTER (order_date <= cutoff) AS INT) AS recency_days,
               max(order_date) > cutoff AS bought_again
        FROM (SELECT *, max(order_date) OVER () - 180 AS cutoff FROM order_lines)
        WHERE customer_id IS NOT NULL GROUP BY customer_id, cutoff HAVING min(order_date) <= cutoff
    """
    assert_matches_sql(predictions_df.drop("probability"), medium_shop, expected_sql)
    pdf = predictions_df.toPandas()
    recency_auc = area_under_roc(-pdf.recency_days, pdf.bought_again)
    assert area_under_roc(pdf.probability, pdf.bought_again) > recency_auc
    assert pdf.probability.mean() == pytest.approx(pdf.bought_again.mean(), abs=0.05)


@pytest.mark.parametrize("days", [350, 450, 500])
def test_repeat_purchase_auc_and_calibration_on_short_history(spark, large_shop, days):
    shop = Shop.open(spark, large_shop)
    recent_df = shop.sliced(start=shop.coverage.last - timedelta(days - 1)).lines
    pdf = predict_repeat_purchase(
        recent_df, shop.coverage.last - timedelta(180), 180
    ).toPandas()
    recency_auc = area_under_roc(-pdf.recency_days, pdf.bought_again)
    assert area_under_roc(pdf.probability, pdf.bought_again) > recency_auc
    assert pdf.probability.mean() == pytest.approx(pdf.bought_again.mean(), abs=0.1)


def test_sales_after_cutoff_do_not_leak_into_predictions(spark, small_shop):
    def predict_probabilities(df):
        predictions_df = predict_repeat_purchase(df, cutoff, 180).select(
            "customer_id", "probability"
        )
        return dict(predictions_df.collect())

    sales_df = Shop.open(spark, small_shop).lines
    cutoff = date(2023, 6, 1)
    history_df = sales_df.where(F.col("order_date") <= cutoff)
    assert predict_probabilities(sales_df) == pytest.approx(
        predict_probabilities(history_df)
    )


def test_probability_decays_with_inactivity_without_training_labels(spark):
    cutoff = date(2024, 1, 1)
    rows = [(days, cutoff - timedelta(days)) for days in (0, 30, 170)]
    predictions_df = predict_repeat_purchase(
        spark.createDataFrame(rows, ["customer_id", "order_date"]), cutoff, 180
    )
    prob_0d, prob_30d, prob_170d = column(predictions_df, "probability", "recency_days")
    assert 1 > prob_0d > prob_30d > prob_170d > 0


def test_digest_detects_only_injected_trends_and_level_shifts(spark, monthly_shop):
    rng = random.Random(5)

    def make_sales(level_fn):
        shared_factors = [1.02**t * (1.5 if t % 12 == 9 else 1) for t in range(72)]
        return [
            round(level_fn(t) * shared_factors[t] * rng.uniform(0.98, 1.02))
            for t in range(72)
        ]

    level_fns = {
        "climber": lambda t: 1000 + 30 * t,
        "fader": lambda t: 4000 - 30 * t,
        "jumper": lambda t: 1000 if t < 30 else 3000,
        "dropper": lambda t: 3000 if t < 30 else 1000,
        "steady": lambda t: 5000,
        "seasonal": lambda t: 3000 if t % 12 < 3 else 500,
    }
    shop = monthly_shop(
        {brand: make_sales(level_fn) for brand, level_fn in level_fns.items()}
    )
    rows = insights.insight_digest(spark, shop).orderBy("rank_no").collect()
    assert {
        row.member: (row.kind, row.since, row.revenue_impact > 0) for row in rows
    } == {
        "climber": ("trend", month(36), True),
        "fader": ("trend", month(36), False),
        "jumper": ("break", month(30), True),
        "dropper": ("break", month(30), False),
    }
    abs_impacts = [abs(row.revenue_impact) for row in rows]
    assert abs_impacts == sorted(abs_impacts, reverse=True)
    assert all(row.finding.startswith(f"brand {row.member} ") for row in rows)


def test_digest_returns_requested_number_of_findings(spark, monthly_shop):
    slopes = {f"brand {n}": (n + 5) * (-1) ** n for n in range(14)}
    shop = monthly_shop(
        {brand: range(2000, 2000 + 48 * s, s) for brand, s in slopes.items()}
    )
    digest_df = insights.insight_digest(spark, shop, n=12)
    assert column(digest_df, "rank_no", "rank_no") == list(range(1, 13))


def test_return_prediction_auc_and_calibration_on_holdout(spark, medium_shop):
    pdf = (
        insights.predict_returns(spark, medium_shop)
        .dropna(subset="returned")
        .toPandas()
    )
    category_rate_sql = """
        SELECT returned, avg(CAST(returned AS INT)) FILTER (order_date <= cutoff)
                             OVER (PARTITION BY category) AS rate
        FROM (SELECT *, max(order_date) OVER () - 365 AS cutoff FROM order_lines)
        LEFT JOIN products USING (product_id)
        QUALIFY order_date > cutoff AND returned IS NOT NULL
    """
    baseline_pdf = run_sql(medium_shop, category_rate_sql).to_pandas()
    assert len(pdf) == len(baseline_pdf)
    min_auc = area_under_roc(baseline_pdf.rate, baseline_pdf.returned) - 0.02
    assert area_under_roc(pdf.probability, pdf.returned) > min_auc
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), abs=0.02)


def test_return_rates_use_only_training_period(spark, shop_of):
    train_lines = [
        line(n, date(2022, 1, 1), product_id=n % 2, returned=n % 4 == 0)
        for n in range(400)
    ]
    holdout_lines = [
        line(n, date(2024, 1, 1), product_id=n, returned=True) for n in (0, 1, 2, 9)
    ]
    products = [{"product_id": n, "category": name} for n, name in enumerate("ABA")]
    shop = shop_of(order_lines=train_lines + holdout_lines, products=products)
    probabilities = column(
        insights.predict_returns(spark, shop), "probability", "product_id"
    )
    assert probabilities == pytest.approx([0.5, 0, 0.5, 0.25], abs=0.01)
    no_history_df = insights.predict_returns(spark, shop_of(order_lines=holdout_lines))
    assert row_counts(no_history_df.select("probability")) == {(None,): 4}


@pytest.mark.parametrize(
    "job",
    [
        insights.predict_returns,
        insights.segment_customers,
        insights.cluster_season_profiles,
        insights.sales_drivers,
        insights.predict_repeat_purchase,
        insights.insight_digest,
    ],
)
def test_empty_input_produces_no_insights(spark, empty_shop, job):
    assert job(spark, empty_shop).isEmpty()
