"""Daily totals and alerts from a stream of order lines.

A line counts towards its order date however late it arrives, so streaming state could never be
evicted. The stored totals serve as the state instead: each batch is aggregated independently and
merged into the affected year partitions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.frames import empty_df
from tillwise.functions.calendar import DAY, EMPTY_COVERAGE, Coverage
from tillwise.operators.incremental import merge_aggregates
from tillwise.operators.series import Series
from tillwise.operators.trends import detect_anomalies
from tillwise.sources import folders
from tillwise.sources.sinks import UpdatableTable, read_stored, write_table
from tillwise.streaming.runner import start_job
from tillwise.workspace import staged

# Aggregate functions used to merge totals across batches.
DAILY_MERGES = {
    "lines": F.sum,
    "revenue": F.sum,
    "units": F.sum,
    "last_loaded_at": F.max,
}

_ALERT_FIELDS = (
    "order_date date, y decimal(38,4), baseline_mean double, baseline_stddev double, "
    "direction string"
)
_BATCH_MARK = "_batch-"
_FIRST_DAY_MARK = "_first-day-"
_LAST_DAY_MARK = "_last-day-"


@dataclass(frozen=True)
class DailyTotals:
    """Maintains ``lines``, ``revenue``, ``units`` and ``last_loaded_at`` per order date and group.

    ``summarize`` computes these metrics by ``order_date`` and ``by`` for one batch of ``lines``.
    """

    lines: DataFrame
    summarize: Callable[[DataFrame], DataFrame]
    by: Sequence[str]
    folder: str

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that merges each batch into the stored totals."""
        return start_job(self.lines, self._store, self.folder, trigger_interval)

    def stored(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        empty_totals = self.summarize(
            empty_df(self.lines.sparkSession, self.lines.schema)
        )
        return self._table(empty_totals).read().select(*empty_totals.columns)

    def _table(self, totals: DataFrame) -> UpdatableTable:
        schema = StructType(
            [*totals.schema, *StructType.fromDDL("batch bigint, order_year int")]
        )
        return UpdatableTable(
            totals.sparkSession, f"{self.folder}/totals", schema, "order_year"
        )

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        with staged(self.summarize(lines)) as changes:
            self._apply(changes, batch_id)

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        with_year = changes.withColumn("order_year", F.year("order_date"))
        merge_aggregates(
            self._table(changes),
            with_year,
            ["order_date", *self.by],
            DAILY_MERGES,
            batch_id,
        )


@dataclass(frozen=True)
class SalesAlerts(DailyTotals):
    """Maintains revenue anomaly alerts alongside the daily totals.

    A day is flagged if its revenue is more than ``threshold`` standard deviations from the mean of
    the preceding ``days`` days. A line affects its own day and the baselines of the next ``days``
    days. Only those are re-evaluated, which can also retract alerts. The latest day is incomplete
    and is skipped. Batches alternate between two folders, so readers always see a complete version.
    """

    days: int = 28
    threshold: float = 3.0

    def stored(self) -> DataFrame:
        """Return the alerts as of the last completed batch."""
        spark = self.lines.sparkSession
        batch_ids = [
            folders.get_max_marker(spark, self._version(slot), _BATCH_MARK)
            for slot in (0, 1)
        ]
        latest_path = self._version(max(batch_id or 0 for batch_id in batch_ids))
        return read_stored(spark, latest_path, self._schema(super().stored()))

    def _version(self, batch_id: int) -> str:
        return f"{self.folder}/alerts/{batch_id % 2}"

    def _schema(self, totals: DataFrame) -> StructType:
        return StructType(
            [*totals.select(*self.by).schema, *StructType.fromDDL(_ALERT_FIELDS)]
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        super()._apply(changes, batch_id)
        spark = changes.sparkSession
        old_path = self._version(batch_id - 1)
        new_path = self._version(batch_id)
        if folders.get_max_marker(spark, new_path, _BATCH_MARK) == batch_id:
            return
        changed_days = set(changes.agg(F.collect_set("order_date")).first()[0])
        previous = _stored_coverage(spark, old_path)
        dates = changed_days | (
            {previous.first, previous.last} if previous != EMPTY_COVERAGE else set()
        )
        coverage = Coverage(min(dates), max(dates)) if dates else EMPTY_COVERAGE

        closed_days = _closed_days(coverage)
        dirty_days = changed_days | (closed_days - _closed_days(previous))
        affected_days = {
            day + timedelta(n) for day in dirty_days for n in range(self.days + 1)
        } & closed_days
        alerts = read_stored(spark, old_path, self._schema(changes))
        if affected_days := {
            day for day in affected_days if (day - coverage.first).days >= self.days
        }:
            alerts = self._rejudge(alerts, self._table(changes), affected_days)
        write_table(alerts, new_path)
        folders.write_marker(
            spark, f"{new_path}/{_FIRST_DAY_MARK}{coverage.first.toordinal()}"
        )
        folders.write_marker(
            spark, f"{new_path}/{_LAST_DAY_MARK}{coverage.last.toordinal()}"
        )
        folders.write_marker(spark, f"{new_path}/{_BATCH_MARK}{batch_id}")

    def _rejudge(
        self, alerts: DataFrame, totals: UpdatableTable, affected_days: set[date]
    ) -> DataFrame:
        """Recompute the alerts for ``affected_days``, reading only those days and their baselines.

        The required dates are mapped to consecutive ``period`` values, so the gap between a
        late-arriving line and the current date adds no work.
        """
        dates = sorted(
            {day - timedelta(n) for day in affected_days for n in range(self.days + 1)}
        )
        periods = [dates[0] + timedelta(n) for n in range(len(dates))]
        columns = {
            "order_date": dates,
            "period": periods,
            "is_due": [d in affected_days for d in dates],
        }
        calendar = F.broadcast(alerts.sparkSession.createDataFrame(pa.table(columns)))

        daily = totals.read({day.year for day in dates}).join(calendar, "order_date")
        observed = daily.select(*self.by, "period", F.col("revenue").alias("y"))
        series = Series(
            observed, self.by, Coverage(periods[0], periods[-1]).touched(DAY)
        )
        anomalies = detect_anomalies(series, self.days, self.threshold).filter(
            "is_anomaly"
        )
        direction = F.when(F.col("y") > F.col("baseline_mean"), "high").otherwise("low")
        new_alerts = anomalies.join(calendar.filter("is_due"), "period").withColumn(
            "direction", direction
        )
        unchanged_alerts = alerts.join(
            calendar.filter("is_due"), "order_date", "left_anti"
        )
        return new_alerts.select(*alerts.columns).unionByName(unchanged_alerts)


def _stored_coverage(spark: SparkSession, path: str) -> Coverage:
    bounds = [
        folders.get_max_marker(spark, path, prefix)
        for prefix in (_FIRST_DAY_MARK, _LAST_DAY_MARK)
    ]
    return (
        EMPTY_COVERAGE if None in bounds else Coverage(*map(date.fromordinal, bounds))
    )


def _closed_days(coverage: Coverage) -> set[date]:
    """Return all days in ``coverage`` except the last."""
    return {
        coverage.first + timedelta(n)
        for n in range((coverage.last - coverage.first).days)
    }
