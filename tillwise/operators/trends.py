"""Time series operators for growth, smoothing, seasonality and anomaly detection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.calendar import MONTH, YEAR, Grain, fiscal_year
from tillwise.functions.fitting import fit_lad_regression
from tillwise.functions.measures import coalesce_zero, safe_divide
from tillwise.operators.joins import join_groups, lookup
from tillwise.operators.series import Series

# Relative tolerance, so that floating-point error alone cannot push a value over a threshold.
_EPSILON = 1e-12


def period_growth(series: Series, lags: Mapping[str, int]) -> DataFrame:
    """Add period-over-period ``<name>_change`` and ``<name>_growth`` columns for each lag."""
    columns = {}
    for name, lag in lags.items():
        prior_value = F.lag("y", lag).over(series.in_time)
        columns[f"{name}_change"] = F.col("y") - prior_value
        columns[f"{name}_growth"] = safe_divide(F.col("y") - prior_value, prior_value)
    return series.rows().withColumns(columns)


def moving_stats(series: Series, n: int) -> DataFrame:
    """Add the ``moving_mean`` and sample ``moving_stddev`` of each full window of ``n`` values."""
    trailing_window = series.in_time.rowsBetween(1 - n, 0)
    is_full_window = F.col("t") >= n - 1
    statistics = {
        "moving_mean": F.when(is_full_window, F.avg("_y").over(trailing_window)),
        "moving_stddev": F.when(
            is_full_window, F.stddev_samp("_y").over(trailing_window)
        ),
    }
    return _with_double(series).withColumns(statistics).drop("_y")


def running_totals(
    series: Series, reset_grains: Mapping[str, Grain | None]
) -> DataFrame:
    """Add cumulative sums that reset at each period of their grain, or never if it is ``None``."""
    totals = {}
    for name, grain in reset_grains.items():
        reset_cols = [] if grain is None else [grain.start("period")]
        window = Window.partitionBy(*series.keys, *reset_cols).orderBy("t")
        totals[name] = F.sum("y").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return series.rows().withColumns(totals)


def fiscal_year_to_date(series: Series, start_month: int) -> DataFrame:
    """Add ``fiscal_year``, ``ytd``, ``prior_ytd`` and ``ytd_growth`` to monthly series.

    ``ytd`` is null for a fiscal year that starts before the first date in the data.
    """
    _require_grain(series, MONTH)
    ytd_window = Window.partitionBy(*series.keys, "fiscal_year").orderBy("t")
    year_start = F.make_date("fiscal_year", F.lit(start_month), F.lit(1))
    ytd = F.when(
        year_start >= series.calendar.coverage.first, F.sum("y").over(ytd_window)
    )
    return (
        series.rows()
        .withColumn("fiscal_year", fiscal_year("period", start_month))
        .withColumn("ytd", ytd)
        .withColumn("prior_ytd", F.lag("ytd", MONTH.season).over(series.in_time))
        .withColumn(
            "ytd_growth", safe_divide(F.col("ytd") - F.col("prior_ytd"), "prior_ytd")
        )
    )


def share_of_total(series: Series, within: Sequence[str] = ()) -> DataFrame:
    """Add the period ``total``, each key's ``share`` of it and the ``share_change`` from the
    previous period. ``within`` lists additional grouping keys for the totals.
    """
    # Aggregate and join back, as the totals are small. A window partitioned by period would
    # shuffle all of a period's keys into a single task.
    totals = series.observed.groupBy(*within, "period").agg(F.sum("y").alias("total"))
    if within:
        joined = lookup(series.rows(), totals, [*within, "period"], match_nulls=True)
    else:
        joined = join_groups(series.rows(), F.broadcast(totals), ["period"])
    shares = joined.withColumn("share", safe_divide("y", "total"))
    return shares.withColumn(
        "share_change", F.col("share") - F.lag("share").over(series.in_time)
    )


def linear_trend(series: Series) -> DataFrame:
    """Fit a least-squares line per series: ``periods``, ``slope``, ``intercept`` and ``r2``."""
    moments = (
        _with_double(series)
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("periods"),
            F.avg("t").alias("mean_t"),
            F.avg("_y").alias("mean_y"),
            F.var_pop("t").alias("var_t"),
            F.var_pop("_y").alias("var_y"),
            F.covar_pop("t", "_y").alias("covariance"),
        )
    )
    slope = safe_divide("covariance", "var_t")
    return moments.select(
        *series.keys,
        "periods",
        slope.alias("slope"),
        (F.col("mean_y") - slope * F.col("mean_t")).alias("intercept"),
        safe_divide(slope * F.col("covariance"), "var_y").alias("r2"),
    )


def robust_trend(series: Series) -> DataFrame:
    """Fit a least absolute deviations (LAD) line per series.

    Returns ``periods``, ``slope``, ``intercept`` and ``abs_error``.
    """
    length = series.calendar.length
    fits = (
        series.histories()
        .filter(F.lit(length > 0))
        .select(
            *series.keys, fit_lad_regression(F.col("history"), length).alias("line")
        )
    )
    return fits.select(
        *series.keys, F.lit(length).cast("bigint").alias("periods"), "line.*"
    )


def compound_growth(series: Series) -> DataFrame:
    """Compute the compound annual growth rate (``cagr``) from ``first_value`` to ``last_value``.

    The rate is null unless both values are positive and fall in different years.
    """
    _require_grain(series, YEAR)
    years = series.calendar.length - 1
    first = series.calendar.first_day(0)
    last = series.calendar.first_day(years)
    endpoints = series.observed.groupBy(*series.keys).agg(
        F.lit(first.year).alias("first_year"),
        F.lit(last.year).alias("last_year"),
        coalesce_zero(F.max(F.when(F.col("period") == first, F.col("y")))).alias(
            "first_value"
        ),
        coalesce_zero(F.max(F.when(F.col("period") == last, F.col("y")))).alias(
            "last_value"
        ),
    )
    rate = (
        F.pow(
            safe_divide("last_value", "first_value"),
            safe_divide(F.lit(1), F.lit(years)),
        )
        - 1
    )
    is_defined = (F.col("first_value") > 0) & (F.col("last_value") > 0)
    return endpoints.filter(F.lit(years >= 0)).withColumn(
        "cagr", F.when(is_defined, rate)
    )


def seasonal_index(series: Series) -> DataFrame:
    """Compute ``mean_y`` per seasonal ``position`` and its ratio to the average of those means.

    Positions are 1-based, starting at January, the first quarter or Monday.
    """
    calendar = series.calendar
    season = series.calendar.grain.season
    position = (F.col("t") + calendar.grain.number(calendar.start)) % season + 1
    sums = (
        series.rows()
        .groupBy(*series.keys, position.cast("int").alias("position"))
        .agg(F.sum("y").alias("total"), F.count("*").alias("occurrences"))
    )
    # Scale by a common multiple of the occurrence counts to keep the means exact, so that rounding
    # error cannot turn a zero sum into a nonzero denominator.
    cycles = max(calendar.length // season, 1)
    scaled_mean = F.col("total") * (cycles * (cycles + 1) / F.col("occurrences")).cast(
        "bigint"
    )
    window = Window.partitionBy(*series.keys)
    index = safe_divide(
        scaled_mean * F.count("*").over(window), F.sum(scaled_mean).over(window)
    )
    return sums.select(
        *series.keys,
        "position",
        safe_divide("total", "occurrences").alias("mean_y"),
        index.alias("seasonal_index"),
    )


def decompose(series: Series) -> DataFrame:
    """Decompose ``y`` into additive ``trend``, ``seasonal`` and ``residual`` components.

    The trend is the centred moving average over one seasonal cycle and is null at both ends of the
    series. All three components are null for series shorter than two cycles.
    """
    length = series.calendar.length
    season = series.calendar.grain.season
    half = season // 2
    window_sum = F.sum("_y").over(series.in_time.rowsBetween(-half, half))
    if season % 2 == 0:
        edge_sum = F.lag("_y", half).over(series.in_time) + F.lead("_y", half).over(
            series.in_time
        )
        window_sum = window_sum - edge_sum / 2
    has_trend = F.col("t").between(half, length - 1 - half) & F.lit(
        length >= 2 * season
    )
    position_window = Window.partitionBy(*series.keys, F.col("t") % season)
    first_cycle_effect = F.when(F.col("t") < season, F.col("_effect"))
    mean_effect = F.avg(first_cycle_effect).over(Window.partitionBy(*series.keys))
    return (
        _with_double(series)
        .withColumn("trend", F.when(has_trend, window_sum / season))
        .withColumn(
            "_effect", F.avg(F.col("_y") - F.col("trend")).over(position_window)
        )
        .withColumn("seasonal", F.col("_effect") - mean_effect)
        .withColumn("residual", F.col("_y") - F.col("trend") - F.col("seasonal"))
        .drop("_y", "_effect")
    )


def detect_anomalies(series: Series, n: int, threshold: float = 3.0) -> DataFrame:
    """Flag values more than ``threshold`` sample standard deviations from the rolling mean.

    The baseline is the previous ``n`` values. Adds ``baseline_mean``, ``baseline_stddev``, ``z``
    and ``is_anomaly``, all null for the first ``n`` periods. If the baseline is constant, any
    change is an anomaly and ``z`` is null.
    """
    baseline_window = series.in_time.rowsBetween(-n, -1)
    has_baseline = F.col("t") >= n
    std = F.stddev_samp("_y").over(baseline_window)
    # Averaging identical doubles can introduce rounding error, causing false positives when the
    # standard deviation is 0. Use the previous value in that case.
    mean = F.when(std == 0, F.lag("_y").over(series.in_time)).otherwise(
        F.avg("_y").over(baseline_window)
    )
    baselines = _with_double(series).withColumns(
        {
            "baseline_mean": F.when(has_baseline, mean),
            "baseline_stddev": F.when(has_baseline, std),
        }
    )
    deviation = F.col("_y") - F.col("baseline_mean")
    limit = F.col("baseline_stddev") * (threshold * (1 + _EPSILON))
    columns = {
        "z": safe_divide(deviation, "baseline_stddev"),
        "is_anomaly": F.abs(deviation) > limit,
    }
    return baselines.withColumns(columns).drop("_y")


def _with_double(series: Series) -> DataFrame:
    """Add ``_y``, ``y`` cast to double, to avoid repeating the cast in every window frame."""
    return series.rows().withColumn("_y", F.col("y").cast("double"))


def _require_grain(series: Series, grain: Grain) -> None:
    if series.calendar.grain != grain:
        raise ValueError(
            f"needs one value per {grain.name}, not per {series.calendar.grain.name}"
        )
