import pytest


@pytest.fixture(scope="package", autouse=True)
def three_input_partitions(spark):
    """Exercise cross-partition behaviour without starting a Python task on every core."""
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "3")
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
