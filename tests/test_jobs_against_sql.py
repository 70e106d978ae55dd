"""Compare every exact job with its DuckDB reference query on typical and edge-case datasets."""

import pytest

from tests.helpers import LARGE_DATA_CONF, assert_matches_sql
from tillwise.models.concurrency import map_concurrently
from tillwise.plans import (
    charts,
    charts_sql,
    cleaning,
    cleaning_sql,
    customers,
    customers_sql,
    forecasts,
    forecasts_sql,
    ingestion,
    ingestion_sql,
    products,
    products_sql,
    quality,
    quality_sql,
    streams,
    streams_sql,
    summaries,
    summaries_sql,
    trends,
    trends_sql,
    upkeep,
    upkeep_sql,
)

SQL_BY_JOB = {
    ingestion.read_checked_table: ingestion_sql.CHECKED_LINES,
    ingestion.read_raw_csv: ingestion_sql.RAW_CSV_RECORDS,
    ingestion.union_extracts: ingestion_sql.UNIONED_EXTRACTS,
    ingestion.preprocess_extracts: ingestion_sql.CLEANED_ORDERS,
    ingestion.build_sales_fact: ingestion_sql.SALES_FACT,
    ingestion.write_curated: ingestion_sql.STORED_YEARS,
    upkeep.merge_order_revisions: upkeep_sql.MERGED_ORDERS,
    upkeep.refresh_monthly_sales: upkeep_sql.REFRESHED_MONTHS,
    cleaning.parse_dates: cleaning_sql.PARSED_DATES,
    cleaning.parse_amounts: cleaning_sql.PARSED_AMOUNTS,
    cleaning.standardize_labels: cleaning_sql.STANDARD_PRIORITIES,
    cleaning.deduplicate: cleaning_sql.NEWEST_RECORDS,
    cleaning.impute_missing: cleaning_sql.IMPUTED_LINES,
    cleaning.repair_order_lines: cleaning_sql.REPAIRED_LINES,
    cleaning.treat_outliers: cleaning_sql.CAPPED_OUTLIERS,
    quality.validate_rows: quality_sql.VALIDATED_LINES,
    quality.profile_columns: quality_sql.COLUMN_PROFILES,
    quality.check_references: quality_sql.UNMATCHED_IDS,
    quality.reconcile_order_totals: quality_sql.ORDER_PROBLEMS,
    summaries.filter_sales: summaries_sql.FILTERED_SALES,
    summaries.add_calendar: summaries_sql.LINES_WITH_CALENDAR,
    summaries.sales_by_period: summaries_sql.HEADLINE_BY_PERIOD,
    summaries.sales_rollup: summaries_sql.PRODUCT_ROLLUP,
    summaries.kpi_summary: summaries_sql.KPIS_BY_SEGMENT_AND_CHANNEL,
    summaries.dashboard_tables: summaries_sql.DASHBOARD_CUBE,
    summaries.filtered_sales_report: summaries_sql.DASHBOARD_PAGE,
    summaries.discount_bands: summaries_sql.DISCOUNT_BANDS,
    summaries.shipping_and_returns: summaries_sql.SHIPPING_AND_RETURNS,
    trends.category_growth_report: trends_sql.CATEGORY_GROWTH,
    trends.fill_gaps: trends_sql.FILLED_PRODUCT_MONTHS,
    trends.period_growth: trends_sql.BRAND_GROWTH,
    trends.moving_stats: trends_sql.MOVING_STATS,
    trends.running_total: trends_sql.RUNNING_TOTALS,
    trends.fiscal_year_to_date: trends_sql.FISCAL_YEAR_TO_DATE,
    trends.share_of_total: trends_sql.BRAND_SHARES,
    trends.payment_mix_trend: trends_sql.PAYMENT_MIX,
    trends.linear_trend: trends_sql.PRODUCT_TREND_LINES,
    trends.compound_growth: trends_sql.COMPOUND_GROWTH,
    trends.seasonal_index: trends_sql.SEASONAL_INDEXES,
    trends.decompose: trends_sql.DECOMPOSED_UNITS,
    trends.detect_anomalies: trends_sql.WEEKLY_ANOMALIES,
    trends.tag_periods: trends_sql.LINES_WITH_PROMOTION,
    trends.promotion_lift: trends_sql.PROMOTION_LIFT,
    charts.histogram: charts_sql.AMOUNT_HISTOGRAM,
    charts.box_stats: charts_sql.AMOUNT_BOXES,
    charts.heatmap: charts_sql.REVENUE_BY_YEAR_AND_MONTH,
    charts.correlation_matrix: charts_sql.MEASURE_CORRELATIONS,
    customers.customer_insights: customers_sql.CUSTOMER_PROFILES,
    customers.rfm_scores: customers_sql.RFM_SCORES,
    customers.cohort_retention: customers_sql.COHORT_RETENTION,
    customers.customer_lifetime_value: customers_sql.LIFETIME_VALUE,
    customers.customer_flow: customers_sql.CUSTOMER_FLOW,
    customers.new_and_returning_revenue: customers_sql.REVENUE_BY_BUYER_TYPE,
    products.abc_classes: products_sql.ABC_CLASSES,
    products.abc_migration: products_sql.ABC_MIGRATION,
    products.top_n: products_sql.BEST_AND_WORST_PRODUCTS,
    products.top_movers: products_sql.TOP_MOVERS,
    products.net_revenue_after_returns: products_sql.NET_REVENUE,
    products.price_volume_bridge: products_sql.PRICE_VOLUME_BRIDGE,
    products.products_bought_together: products_sql.PRODUCT_PAIRS,
    products.classify_demand: products_sql.DEMAND_CLASSES,
    products.discount_elasticity: products_sql.DISCOUNT_ELASTICITY,
    products.product_life_cycle: products_sql.LIFE_CYCLES,
    forecasts.forecast_sales: forecasts_sql.BEST_BRAND_FORECASTS,
    forecasts.forecast_features: forecasts_sql.PRODUCT_FEATURES,
    forecasts.time_splits: forecasts_sql.TIME_SPLITS,
    forecasts.forecast_naive: forecasts_sql.NAIVE_FORECASTS,
    forecasts.forecast_trend_seasonal: forecasts_sql.TREND_SEASONAL_FORECASTS,
    forecasts.forecast_holt_winters: forecasts_sql.HOLT_WINTERS_FORECASTS,
    forecasts.forecast_intermittent: forecasts_sql.DEMAND_RATE_FORECASTS,
    forecasts.forecast_intervals: forecasts_sql.FORECAST_INTERVALS,
    forecasts.forecast_top_down: forecasts_sql.TOP_DOWN_FORECASTS,
    forecasts.backtest: forecasts_sql.BACKTEST_SCORES,
    forecasts.forecast_metrics: forecasts_sql.PLAN_ACCURACY,
    streams.stream_daily_sales: streams_sql.DAILY_TOTALS,
    streams.stream_sales_alerts: streams_sql.SALES_ALERTS,
    streams.stream_curate_extracts: streams_sql.ROUTED_RECORDS,
    streams.stream_match_orders: streams_sql.MATCHED_LINES,
}


@pytest.fixture(scope="module")
def unusual_session(spark):
    """Return a session that forces large-data code paths and has non-UTC date boundaries."""
    session = spark.newSession()
    for key, value in {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(
    spark, unusual_session, small_shop, young_shop, empty_shop, odd_shop, job
):
    def check_job_output(shop):
        try:
            result_df = job(unusual_session if shop == odd_shop else spark, shop)
            assert_matches_sql(result_df, shop, SQL_BY_JOB[job])
        except Exception as exc:
            exc.add_note(f"on the shop in {shop}")
            raise

    map_concurrently(
        spark, check_job_output, [small_shop, young_shop, empty_shop, odd_shop]
    )
