"""Time grains (day, week, month, quarter, year), calendars and table date coverage."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import as_column

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Grain:
    """A time grain measured in ``days`` or ``months``, with ``season`` periods per cycle."""

    name: str
    season: int
    days: int = 0
    months: int = 0

    def start(self, day: Column | str) -> Column:
        """Truncate ``day`` to the start of its period. Weeks start on Monday."""
        return as_column(day) if self.days == 1 else F.trunc(day, self.name)

    def shift(self, start: Column, periods: Column) -> Column:
        """Shift the period start date ``start`` forward by ``periods`` periods."""
        if self.days:
            return F.date_add(start, (periods * self.days).cast("int"))
        return F.add_months(start, (periods * self.months).cast("int"))

    def between(self, start: Column | str, end: Column | str) -> Column:
        """Return the number of periods between two period start dates."""
        if self.days:
            return F.floor(F.datediff(end, start) / self.days)
        months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
        return F.floor(months / self.months)

    def number(self, day: date) -> int:
        """Return the ordinal of the period containing ``day``."""
        if self.days:
            return (day - date.min).days // self.days
        return (day.year * 12 + day.month - 1) // self.months

    def first_day(self, ordinal: int) -> date:
        """Return the start date of the period with the given ordinal."""
        if self.days:
            return date.min + timedelta(days=ordinal * self.days)
        year, month = divmod(ordinal * self.months, 12)
        return date(year, month + 1, 1)


DAY = Grain("day", season=7, days=1)
WEEK = Grain("week", season=52, days=7)
MONTH = Grain("month", season=12, months=1)
QUARTER = Grain("quarter", season=4, months=3)
YEAR = Grain("year", season=1, months=12)
GRAINS = {grain.name: grain for grain in (DAY, WEEK, MONTH, QUARTER, YEAR)}


@dataclass(frozen=True)
class Coverage:
    """The inclusive date range covered by a table. The range is empty if ``first > last``."""

    first: date
    last: date

    @classmethod
    def of(
        cls, df: DataFrame, start_col: str = "order_date", end_col: str | None = None
    ) -> "Coverage":
        """Return the range from ``min(start_col)`` to ``max(end_col or start_col)`` in ``df``."""
        min_date, max_date = df.agg(
            F.min(start_col), F.max(end_col or start_col)
        ).first()
        return EMPTY_COVERAGE if min_date is None else cls(min_date, max_date)

    def holds(self, grain: Grain, period_start: Column | str) -> Column:
        """Return whether the period beginning on ``period_start`` is fully covered."""
        start = as_column(period_start)
        end = F.date_sub(grain.shift(start, F.lit(1)), 1)
        return (start >= self.first) & (end <= self.last)

    def touched(self, grain: Grain) -> "Calendar":
        """Return a calendar of all periods that overlap the date range."""
        start = grain.number(self.first)
        length = grain.number(self.last) - start + 1 if self.first <= self.last else 0
        return Calendar(grain, grain.first_day(start), length, self)

    def whole(self, grain: Grain) -> "Calendar":
        """Return a calendar of complete periods. Partial ones would look like a drop in sales."""
        start = grain.number(self.first - timedelta(days=1)) + 1
        stop = grain.number(self.last + timedelta(days=1))
        return Calendar(grain, grain.first_day(start), max(stop - start, 0), self)


EMPTY_COVERAGE = Coverage(date(1970, 1, 2), date(1970, 1, 1))


@dataclass(frozen=True)
class Calendar:
    """A sequence of ``length`` consecutive periods, indexed ``t = 0, 1, ...`` from ``start``."""

    grain: Grain
    start: date
    length: int
    coverage: Coverage

    def index(self, period_start: Column | str) -> Column:
        """Convert a period start date to its index ``t``, which may be outside the calendar."""
        return self.grain.between(F.lit(self.start), period_start)

    def period(self, t: Column | str) -> Column:
        """Convert a column of period indexes to period start dates."""
        return self.grain.shift(F.lit(self.start), as_column(t))

    def first_day(self, t: int) -> date:
        """Convert a single period index to its start date."""
        return self.grain.first_day(self.grain.number(self.start) + t)

    def origin(self, periods_back: int = 0) -> int:
        """Return the index ``periods_back`` periods before the last period."""
        return self.length - 1 - periods_back


def fiscal_year(day: Column | str, start_month: int) -> Column:
    """Return the fiscal year of a date, labeled by the calendar year in which it starts."""
    return F.year(day) - (F.month(day) < start_month).cast("int")


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def in_years(day: Column | str, start_year: int, end_year: int) -> Column:
    """Return whether a date is in the inclusive year range, in a form that supports pushdown."""
    return as_column(day).between(date(start_year, 1, 1), date(end_year, 12, 31))
