"""Time series with one value per key and period.

A series has at most one row per calendar period, regardless of sales volume. This bound makes it
safe to run a window over a series or to collect it into an array.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.calendar import Calendar
from tillwise.functions.measures import coalesce_zero


@dataclass(frozen=True)
class Series:
    """A collection of time series that share a calendar.

    ``observed`` has the key columns, ``period`` and the value ``y``, with at most one row per key
    and period. It may have gaps. Every key in it defines a series, even if all of its rows fall
    outside the calendar.
    """

    observed: DataFrame
    keys: Sequence[str]
    calendar: Calendar

    @property
    def in_time(self) -> WindowSpec:
        """The window over the :meth:`rows` of one series, in chronological order."""
        return Window.partitionBy(*self.keys).orderBy("t")

    @property
    def is_complete(self) -> Column:
        """Whether the data covers a row's period from start to end."""
        return self.calendar.coverage.holds(self.calendar.grain, "period").alias(
            "is_complete"
        )

    def with_first_seen(self) -> "Series":
        """Add ``first_seen``, the index of each series' earliest period, as an extra key."""
        first_seen = F.min(self.calendar.index("period")).over(
            Window.partitionBy(*self.keys)
        )
        observed = self.observed.withColumn("first_seen", first_seen)
        return Series(observed, [*self.keys, "first_seen"], self.calendar)

    def rows(self) -> DataFrame:
        """Return the keys, ``period``, its index ``t`` and ``y``, with gaps filled with 0."""
        return self.fill_gaps(y=("y", "zero"))

    def fill_gaps(self, **outputs: tuple[str, str]) -> DataFrame:
        """Return one row per key and period: the keys, ``period``, its index ``t`` and the outputs.

        Each output pairs an observed column with a fill strategy: ``null``, ``zero`` or ``last``
        (forward fill). Each observed row is exploded across the gap that follows it, so no
        calendar table is joined and the result stays partitioned by key.
        """
        observed_t = F.col("_seen")
        window = Window.partitionBy(*self.keys).orderBy("_seen")
        start = F.when(F.lag(observed_t).over(window).isNull(), 0).otherwise(
            F.greatest(observed_t, F.lit(0))
        )
        stop = F.least(F.lead(observed_t).over(window), F.lit(self.calendar.length))
        exploded = (
            self.observed.withColumn("_seen", self.calendar.index("period"))
            .withColumns({"_start": start, "_stop": stop})
            .filter(F.col("_start") < F.col("_stop"))
            .withColumn("t", F.explode(F.sequence("_start", F.col("_stop") - 1)))
        )

        def fill_column(column: str, strategy: str) -> Column:
            observed_value = F.when(F.col("t") == observed_t, F.col(column))
            last_value = F.when(F.col("t") >= observed_t, F.col(column))
            return {
                "null": observed_value,
                "zero": coalesce_zero(observed_value),
                "last": last_value,
            }[strategy]

        values = [fill_column(*spec).alias(name) for name, spec in outputs.items()]
        return exploded.select(
            *self.keys, self.calendar.period("t").alias("period"), "t", *values
        )

    def histories(self) -> DataFrame:
        """Return one row per key, with its values in ``history``, a zero-filled array of doubles."""
        length = self.calendar.length
        t = self.calendar.index("period").cast("int")
        point = F.struct(t.alias("t"), coalesce_zero("y").cast("double").alias("y"))
        points_in_range = F.sort_array(
            F.collect_list(F.when(t.between(0, length - 1), point))
        )
        grouped = self.observed.groupBy(*self.keys).agg(points_in_range.alias("points"))

        def build_padding(stop: Column, point_index: Column) -> Column:
            previous_t = F.coalesce(F.get("points", point_index - 1)["t"], F.lit(-1))
            return F.array_repeat(F.lit(0.0), stop - previous_t - 1)

        segments = F.transform(
            "points", lambda p, i: F.concat(build_padding(p["t"], i), F.array(p["y"]))
        )
        history = F.concat(
            F.flatten(segments), build_padding(F.lit(length), F.size("points"))
        )
        return grouped.select(*self.keys, history.alias("history"))
