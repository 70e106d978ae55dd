"""SparkSession setup with default settings tuned for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings only affect performance and housekeeping, not results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillwise", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence is ``settings``, then spark-submit, then the defaults."""
    conf = SparkConf().setAppName(app_name)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((settings or {}).items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
