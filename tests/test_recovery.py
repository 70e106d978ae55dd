"""Operators that number or salt rows by partition must stay correct when tasks are retried."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.faults import losing_shuffle_output
from tests.helpers import row_counts
from tillwise.operators.joins import lookup
from tillwise.operators.ranking import running_sums

NUM_ROWS = 6000


@pytest.fixture
def rows(spark, as_if_large):
    """Skewed data: every third row has key 0, and all other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(0, NUM_ROWS, 1, 6).withColumn("key", key)


def test_running_sums_recover_from_lost_shuffle_output(spark, rows):
    with losing_shuffle_output(spark) as fault_injected:
        sums_df = running_sums(rows, ["key"], [F.asc("id")], {"rows": F.lit(1)})
        actual = row_counts(sums_df.select("id", "rows_before"))
    assert fault_injected and actual == Counter(
        (id, 0 if id % 3 else id // 3) for id in range(NUM_ROWS)
    )


def test_salted_join_recovers_from_lost_shuffle_output(spark, rows):
    lookup_df = spark.range(NUM_ROWS).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    with losing_shuffle_output(spark) as fault_injected:
        actual = row_counts(lookup(rows, lookup_df, ["key"]).select("id", "double"))
    assert fault_injected and actual == Counter(
        (id, 2 * id if id % 3 else 0) for id in range(NUM_ROWS)
    )
