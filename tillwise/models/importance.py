"""Random forest feature importance."""

from collections.abc import Sequence
from math import ceil

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.workspace import staged

# Size partitions by row count, not file size: a row of a few bytes in Parquet takes about
# 160 bytes in the random forest's cache.
ROWS_PER_TASK = 500_000


def feature_importance(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    seed: int,
    trees: int = 10,
    depth: int = 5,
) -> DataFrame:
    """Rank each ``feature`` by its ``importance`` in a random forest fitted on all complete rows.

    Every split considers all features, because feature subsampling inflates the importance of noise
    when the true predictor is left out. Importance measures predictive value, not causation.
    """
    forest = RandomForestRegressor(
        labelCol=target,
        numTrees=trees,
        maxDepth=depth,
        featureSubsetStrategy="all",
        seed=seed,
    )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    numeric_df = df.select(
        *[F.col(name).cast("double") for name in (*features, target)]
    )
    importances = [0.0] * len(features)
    with staged(numeric_df.dropna()) as train_df:
        rows_used = train_df.count()
        if rows_used:
            model = forest.fit(
                assembler.transform(_repartition_for_training(train_df, rows_used))
            )
            importances = model.featureImportances.toArray().tolist()

    ranked = sorted(zip(features, importances), key=lambda entry: (-entry[1], entry[0]))
    entries = [
        F.struct(
            F.lit(name), F.lit(importance), F.lit(rank), F.lit(rows_used).cast("bigint")
        )
        for rank, (name, importance) in enumerate(ranked, 1)
    ]
    report = df.sparkSession.range(min(rows_used, 1)).select(
        F.inline(F.array(*entries))
    )
    return report.toDF("feature", "importance", "rank_no", "rows_used")


def _repartition_for_training(staged_df: DataFrame, rows: int) -> DataFrame:
    """Repartition a staged table of ``rows`` rows to at most about ``ROWS_PER_TASK`` per partition.

    Trees sample rows by position, so row order must be deterministic for a seed to be reproducible.
    """
    if rows <= ROWS_PER_TASK:
        return staged_df
    num_partitions = max(
        ceil(rows / ROWS_PER_TASK),
        staged_df.sparkSession.sparkContext.defaultParallelism,
    )
    # IDs generated directly on a file scan are stable across task retries.
    indexed = staged_df.withColumn("_row_no", F.monotonically_increasing_id())
    return (
        indexed.repartition(num_partitions, "_row_no")
        .sortWithinPartitions("_row_no")
        .drop("_row_no")
    )
