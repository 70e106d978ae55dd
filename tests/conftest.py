import os
from datetime import date

import pytest

from tests.helpers import LARGE_DATA_CONF
from tests.shops import make_monthly_tables, make_edge_case_tables, write_shop
from tillwise.session import build_session
from tillwise.workspace import discard_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # The tests run thousands of tiny jobs, which finish before the optimizing JIT pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tillwise tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    discard_scratch()


@pytest.fixture
def configure(spark):
    """Override Spark config values for one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def small_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    """Six years of data with nulls, duplicates, ties and hot keys; starts and ends mid-month."""
    return write_shop(
        tmp_path_factory.mktemp("odd"),
        **make_edge_case_tables(date(2019, 2, 10), 2200, 900)
    )


@pytest.fixture(scope="session")
def young_shop(tmp_path_factory):
    """Fourteen complete months, including one complete year: too little history for most models."""
    return write_shop(
        tmp_path_factory.mktemp("young"),
        **make_edge_case_tables(date(2023, 1, 1), 440, 150)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def shop_of(tmp_path_factory):
    """Write a shop dataset from the given rows for each table."""
    return lambda **tables: write_shop(tmp_path_factory.mktemp("shop"), **tables)


@pytest.fixture
def monthly_shop(shop_of):
    """Write a shop dataset with the given monthly unit sales per brand, starting January 2015."""
    return lambda values_by_brand: shop_of(**make_monthly_tables(values_by_brand))
