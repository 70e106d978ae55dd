from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillwise.functions.calendar import GRAINS, EMPTY_COVERAGE, Coverage
from tillwise.operators.slicing import add_calendar


def period_start(day, grain_name):
    return {
        "day": day,
        "week": day - timedelta(day.weekday()),
        "month": day.replace(day=1),
        "quarter": date(day.year, (day.month - 1) // 3 * 3 + 1, 1),
        "year": date(day.year, 1, 1),
    }[grain_name]


@settings(database=None, deadline=None)
@given(
    first=st.dates(date(1960, 1, 1), date(2030, 1, 1)),
    days=st.integers(1, 800),
    name=st.sampled_from(list(GRAINS)),
)
def test_overlapping_and_complete_periods_match_day_counts(first, days, name):
    def count_days_per_period(offsets):
        return Counter(
            period_start(first + timedelta(offset), name) for offset in offsets
        )

    def get_start_dates(calendar):
        return [calendar.first_day(t) for t in range(calendar.length)]

    covered = count_days_per_period(range(days))
    total = count_days_per_period(range(-366, days + 366))
    coverage = Coverage(first, first + timedelta(days - 1))
    assert get_start_dates(coverage.touched(GRAINS[name])) == list(covered)
    assert get_start_dates(coverage.whole(GRAINS[name])) == [
        p for p in covered if covered[p] == total[p]
    ]


@pytest.mark.parametrize("grain", GRAINS.values(), ids=GRAINS)
def test_empty_coverage_has_no_periods(grain):
    assert (
        EMPTY_COVERAGE.touched(grain).length == EMPTY_COVERAGE.whole(grain).length == 0
    )


@pytest.mark.parametrize("grain", GRAINS.values(), ids=GRAINS)
def test_period_index_round_trips_inside_and_outside_calendar_range(spark, grain):
    calendar = Coverage(date(1969, 11, 20), date(1972, 3, 2)).whole(grain)
    rows = [(date(1968, 1, 1) + timedelta(n * 17),) for n in range(120)]
    dates_df = spark.createDataFrame(rows, "d date")
    t = calendar.index(grain.start("d"))
    for day, index, period in dates_df.select("d", t, calendar.period(t)).collect():
        assert period == calendar.first_day(index) == period_start(day, grain.name)


def test_add_calendar_handles_date_in_previous_iso_and_fiscal_year(spark):
    df = spark.createDataFrame([(date(2021, 1, 3),)], "day date")
    assert add_calendar(df, "day", 4).first()[1:] == (2021, 1, 1, 53, 7, True, 2020)
