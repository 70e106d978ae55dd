"""Detection and ranking of significant changes in revenue share across business slices.

Each slice is measured by its share of total revenue, and each month by its year-over-year ``gain``
in share. This controls for growth, seasonality and shocks common to all slices, as well as each
slice's own seasonality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.measures import safe_divide
from tillwise.operators.ranking import top_n
from tillwise.operators.series import Series
from tillwise.operators.trends import share_of_total

# Minimum t-statistic for a finding to be reported.
MIN_STRENGTH = 3.5

# Added to the standard error so that the t-statistic stays finite when the variance is zero.
_MIN_ERROR = 1e-9

# Minimum fraction of the total change that each of a trend's three years must contribute.
_MIN_TREND_STEP = 0.1

# Minimum fraction of a break's level change that must occur within three months.
_MIN_BREAK_ONSET = 0.7

# Multiple-comparisons penalty, since every month is tested as the start of a break.
_BREAK_DISCOUNT = 0.7

_MESSAGE_TEMPLATES = {
    "trend": "%s has been %s share for three years, since %s: from %.2f%% to %.2f%% of revenue",
    "break": "%s began %s share abruptly in %s: from %.2f%% to %.2f%% of revenue",
    "shift": "%s has been %s share for a year, since %s: from %.2f%% to %.2f%% of revenue",
}


def digest(
    slices: Series, n: int = 20, min_strength: float = MIN_STRENGTH
) -> DataFrame:
    """Return the top ``n`` findings in monthly revenue keyed by ``dimension`` and ``member``.

    A finding's ``kind`` is a ``trend`` (share moved the same way in each of the last three years),
    a ``shift`` (the last year differs from the one before) or a ``break`` (a step change in share
    at any time). Its ``strength``, a t-statistic, must be at least ``min_strength``. Findings are
    ranked by absolute ``revenue_impact``, the annual revenue gained or lost relative to a constant
    share. One change often matches several kinds, so only the top finding per slice is kept.
    """
    shares = share_of_total(slices, within=["dimension"])
    monthly_shares = shares.withColumns(
        {
            "y": F.col("y").cast("double"),
            "total": F.col("total").cast("double"),
            "gain": F.col("share") - F.lag("share", 12).over(slices.in_time),
        }
    )
    impact = (F.col("share_after") - F.col("share_before")) * F.col("shop_revenue")
    significant = (
        _find_candidates(_summarize_years(monthly_shares, slices), slices)
        .withColumn("revenue_impact", impact)
        .filter((F.col("strength") >= min_strength) & (impact != 0))
    )
    best_per_kind = top_n(
        significant, [F.desc("fit"), F.asc("since")], 1, [*slices.keys, "kind"]
    )
    impact_order = [F.abs("revenue_impact").desc(), *map(F.asc, [*slices.keys, "kind"])]
    best_per_slice = top_n(best_per_kind, impact_order, 1, slices.keys)
    ranked = top_n(best_per_slice, impact_order, n)
    detail_cols = (
        "kind",
        "since",
        "share_before",
        "share_after",
        "revenue_impact",
        "strength",
    )
    return ranked.select(
        "rank_no", *slices.keys, *detail_cols, _format_message().alias("finding")
    )


def _summarize_years(monthly_shares: DataFrame, slices: Series) -> DataFrame:
    """Add trailing 12-month and 3-month statistics to each month."""
    year_window = slices.in_time.rowsBetween(-11, 0)
    quarter_window = slices.in_time.rowsBetween(-2, 0)
    std_error = safe_divide(
        F.stddev_samp("gain").over(year_window),
        F.sqrt(F.count("gain").over(year_window)),
    )
    return monthly_shares.withColumns(
        {
            "shop_revenue": F.sum("total").over(year_window),
            "share_after": safe_divide(
                F.sum("y").over(year_window), F.sum("total").over(year_window)
            ),
            "year_gain": F.avg("gain").over(year_window),
            "quarter_gain": F.avg("gain").over(quarter_window),
            "evidence": F.avg("gain").over(year_window) / (std_error + _MIN_ERROR),
        }
    )


def _find_candidates(rolling_stats: DataFrame, slices: Series) -> DataFrame:
    """Return a candidate per slice, month and kind, with null finding fields where none matches."""

    def lag_months(column: str, months: int) -> Column:
        return F.lag(column, months).over(slices.in_time)

    def build_finding(
        kind: str, span_months: int, condition: Column, strength: Column
    ) -> Column:
        fields = F.struct(
            F.lit(kind).alias("kind"),
            F.add_months("period", 1 - span_months).alias("since"),
            lag_months("share_after", span_months).alias("share_before"),
            F.abs(strength).alias("strength"),
            F.abs(strength * F.col("year_gain")).alias("fit"),
        )
        return F.when(condition & (F.col("t") >= span_months + 11), fields)

    is_latest = F.col("t") == slices.calendar.origin()
    t_stat = F.col("evidence")
    shares = [lag_months("share_after", months) for months in (36, 24, 12, 0)]
    step_fractions = [
        safe_divide(b - a, shares[-1] - shares[0]) for a, b in zip(shares, shares[1:])
    ]
    is_steady_trend = F.least(*step_fractions) > _MIN_TREND_STEP
    combined_t_stat = (
        t_stat + lag_months("evidence", 12) + lag_months("evidence", 24)
    ) / 3**0.5

    onset_ratio = safe_divide(
        lag_months("quarter_gain", 9) - lag_months("quarter_gain", 12), "year_gain"
    )
    gain_change_ratio = safe_divide(
        F.col("year_gain") - lag_months("year_gain", 12), "year_gain"
    )
    is_abrupt = (onset_ratio > _MIN_BREAK_ONSET) & (
        gain_change_ratio > _MIN_BREAK_ONSET
    )

    candidates = F.array(
        build_finding("trend", 36, is_latest & is_steady_trend, combined_t_stat),
        build_finding("shift", 12, is_latest, t_stat),
        build_finding("break", 12, is_abrupt, t_stat * _BREAK_DISCOUNT),
    )
    with_candidates = rolling_stats.withColumn("kinds", candidates)
    return with_candidates.select(
        *slices.keys, "share_after", "shop_revenue", F.inline("kinds")
    )


def _format_message() -> Column:
    slice_label = F.concat_ws(
        " ", "dimension", F.coalesce("member", F.lit("(unknown)"))
    )
    direction = F.when(F.col("revenue_impact") > 0, "gaining").otherwise("losing")
    percentages = F.col("share_before") * 100, F.col("share_after") * 100
    format_args = (
        slice_label,
        direction,
        F.date_format("since", "MMMM yyyy"),
        *percentages,
    )
    return F.coalesce(
        *[
            F.when(F.col("kind") == k, F.format_string(s, *format_args))
            for k, s in _MESSAGE_TEMPLATES.items()
        ]
    )
