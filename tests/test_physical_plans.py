"""Check physical plans for performance regressions that would only show up at scale."""

import re
from collections import Counter

import pytest

from tests.helpers import get_executed_plan
from tillwise.plans import (
    cleaning,
    customers,
    forecasts,
    ingestion,
    products,
    summaries,
    trends,
)


@pytest.fixture
def plan_of(spark, small_shop, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", "2000")
    return lambda job: get_executed_plan(job(spark, small_shop), capsys)


@pytest.fixture
def scans_of(spark, small_shop, configure):
    """Run a job with auto-broadcast disabled and count scans per table across all its plans."""
    configure("spark.sql.maxMetadataStringLength", "2000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.ui.explainMode", "simple")

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return {
            run.executionId(): run for run in map(latest.apply, range(latest.size()))
        }

    def count_scans(job):
        prior_runs = get_executions()
        job(spark, small_shop).collect()
        job_runs = (
            run for run_id, run in get_executions().items() if run_id not in prior_runs
        )
        plans = [run.physicalPlanDescription() for run in job_runs]
        final_plans = "\n".join(plan.split("== Initial Plan ==")[0] for plan in plans)
        return Counter(
            re.findall(r"FileScan .*?Location: .*?/([^/]+?)\], ", final_plans)
        )

    return count_scans


@pytest.mark.parametrize(
    "job", [summaries.filter_sales, customers.customer_flow, products.top_movers]
)
def test_date_filters_are_pushed_down(plan_of, job):
    assert re.search(
        r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan_of(job)
    )


def test_unused_columns_are_pruned(plan_of):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_of(trends.decompose))) == {
        "order_date:date,product_id:bigint,quantity:bigint",
        "product_id:bigint,brand:string",
    }


@pytest.mark.parametrize(
    "job",
    [
        trends.fill_gaps,
        trends.decompose,
        trends.linear_trend,
        trends.running_total,
        forecasts.forecast_features,
        forecasts.backtest,
    ],
)
def test_series_jobs_shuffle_once_to_aggregate_and_once_by_key(plan_of, job):
    plan = plan_of(job)
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("SinglePartition|Cartesian|NestedLoop|Python|Pandas", plan)


@pytest.mark.parametrize("job", [cleaning.deduplicate, products.top_n])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(job))


def test_global_top_n_avoids_full_sort(plan_of):
    assert "TakeOrderedAndProject(limit=100" in plan_of(products.top_movers)


@pytest.mark.parametrize("job", [summaries.sales_by_period, trends.share_of_total])
def test_order_lines_are_aggregated_in_one_scan(plan_of, job):
    assert len(re.findall(r"FileScan .*order_lines", plan_of(job))) == 1


def test_imputation_shares_scans_across_columns(scans_of):
    assert 0 < scans_of(cleaning.impute_missing)["order_lines.parquet"] <= 4


def test_hot_keys_for_all_joins_are_detected_in_one_scan(scans_of):
    assert scans_of(ingestion.build_sales_fact)["order_lines.parquet"] == 2


def test_preprocessing_reads_archive_once_and_parses_each_file_once(scans_of):
    scans = scans_of(ingestion.preprocess_extracts)
    assert [scans[name] for name in ("csv_lines.parquet", "layout=1", "layout=3")] == [
        1,
        1,
        1,
    ]
