"""Equivalent DuckDB queries for the jobs in :mod:`tillwise.plans.trends`."""

from tillwise.plans.cleaning_sql import clean_label
from tillwise.plans.shop_sql import SALES, series

CATEGORY_GROWTH = f"""
WITH {SALES},
confirmed AS (
    SELECT *, min(order_date) OVER () AS first_sale, max(order_date) OVER () AS last_sale
    FROM sales WHERE has_header
),
grid AS (
    SELECT *, CAST(unnest(generate_series(year(first_sale), year(last_sale))) AS INTEGER) AS year
    FROM (SELECT DISTINCT category, first_sale, last_sale FROM confirmed)
),
yearly AS (
    SELECT g.*, coalesce(sum(c.revenue), 0) AS y
    FROM grid g
    LEFT JOIN confirmed c ON c.category IS NOT DISTINCT FROM g.category AND c.order_year = g.year
    GROUP BY ALL
)
SELECT year AS order_year, category, y AS revenue,
       (y - lag(y) OVER years) / nullif(lag(y) OVER years, 0) AS yoy,
       make_date(year, 1, 1) >= first_sale AND make_date(year, 12, 31) <= last_sale AS is_complete
FROM yearly WINDOW years AS (PARTITION BY category ORDER BY year)
"""

FILLED_PRODUCT_MONTHS = f"""
WITH {series("revenue", "product_id", partial=True)}
SELECT product_id, period, t, y_null, y AS y_zero,
       last_value(y_null IGNORE NULLS) OVER (PARTITION BY product_id ORDER BY t) AS y_last,
       is_complete
FROM series
"""

BRAND_GROWTH = f"""
WITH {series("revenue", "brand", partial=True)}
SELECT brand, period, y,
       y - lag(y) OVER months AS mom_change,
       mom_change / nullif(lag(y) OVER months, 0) AS mom_growth,
       y - lag(y, 12) OVER months AS yoy_change,
       yoy_change / nullif(lag(y, 12) OVER months, 0) AS yoy_growth,
       is_complete
FROM series WINDOW months AS (PARTITION BY brand ORDER BY t)
"""

MOVING_STATS = f"""
WITH {series("revenue", "category", "day")}
SELECT category, period, y,
       CASE WHEN t >= 27 THEN avg(y) OVER recent END AS moving_mean,
       CASE WHEN t >= 27 THEN stddev_samp(y) OVER recent END AS moving_stddev
FROM series WINDOW recent AS (PARTITION BY category ORDER BY t ROWS 27 PRECEDING)
"""

RUNNING_TOTALS = f"""
WITH {series("revenue", "state_id", "day")}
SELECT state_id, period, y,
       sum(y) OVER (PARTITION BY state_id ORDER BY t) AS total_to_date,
       sum(y) OVER (PARTITION BY state_id, year(period) ORDER BY t) AS year_to_date,
       sum(y) OVER (PARTITION BY state_id, year(period), quarter(period) ORDER BY t)
           AS quarter_to_date
FROM series
"""

FISCAL_YEAR_TO_DATE = f"""
WITH {series("revenue", "category, region_name")},
fiscal AS (SELECT *, CAST(year(period - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year FROM series),
summed AS (
    SELECT category, region_name, period, fiscal_year,
           CASE WHEN make_date(fiscal_year, 4, 1) >= (SELECT first_day FROM coverage)
                THEN sum(y) OVER (PARTITION BY category, region_name, fiscal_year ORDER BY t)
           END AS ytd_revenue
    FROM fiscal
)
SELECT *, lag(ytd_revenue, 12) OVER (PARTITION BY category, region_name ORDER BY period)
              AS prior_ytd_revenue,
       (ytd_revenue - prior_ytd_revenue) / nullif(prior_ytd_revenue, 0) AS ytd_growth
FROM summed
"""

BRAND_SHARES = f"""
WITH {series("revenue", "brand", "quarter", partial=True)},
shares AS (SELECT *, y / nullif(sum(y) OVER (PARTITION BY t), 0) AS share FROM series)
SELECT brand, period, y, share,
       share - lag(share) OVER (PARTITION BY brand ORDER BY t) AS share_change, is_complete
FROM shares
"""

PAYMENT_MIX = f"""
WITH paid AS (
    SELECT year(make_timestamp(epoch_us(placed_at))) AS year, {clean_label("payment_raw")} AS method
    FROM order_headers
),
grid AS (
    SELECT method, unnest((SELECT generate_series(min(year), max(year)) FROM paid)) AS year
    FROM (SELECT DISTINCT method FROM paid)
),
shares AS (
    SELECT CAST(g.year AS INTEGER) AS order_year, g.method AS payment_method,
           count(p.year) AS orders,
           orders / nullif(sum(orders) OVER (PARTITION BY g.year), 0) AS share
    FROM grid g LEFT JOIN paid p ON p.method IS NOT DISTINCT FROM g.method AND p.year = g.year
    GROUP BY g.year, g.method
)
SELECT *, share - lag(share) OVER (PARTITION BY payment_method ORDER BY order_year) AS share_change
FROM shares
"""

PRODUCT_TREND_LINES = f"""
WITH {series("revenue", "product_id")}
SELECT product_id, count(*) AS months,
       CASE WHEN count(*) > 1 THEN regr_slope(y, t) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(y, t) END AS intercept,
       CASE WHEN min(y) < max(y) THEN regr_r2(y, t) END AS r2
FROM series GROUP BY product_id
"""

COMPOUND_GROWTH = f"""
WITH {series("revenue", "brand", "year")}
SELECT brand, CAST(year(min(period)) AS INTEGER) AS first_year,
       CAST(year(max(period)) AS INTEGER) AS last_year,
       arg_min(y, t) AS first_revenue, arg_max(y, t) AS last_revenue,
       CASE WHEN first_revenue > 0 AND last_revenue > 0 AND last_year > first_year
            THEN pow(last_revenue / first_revenue, 1 / (last_year - first_year)) - 1 END AS cagr
FROM series GROUP BY brand
"""

SEASONAL_INDEXES = f"""
WITH {series("units", "brand")}
SELECT brand, CAST(month(period) AS INTEGER) AS month_of_year, avg(y) AS mean_y,
       mean_y / nullif(avg(mean_y) OVER (PARTITION BY brand), 0) AS seasonal_index
FROM series GROUP BY brand, month_of_year
"""

DECOMPOSED_UNITS = f"""
WITH {series("units", "brand")},
smoothed AS (
    SELECT *, CASE WHEN n >= 24 AND t BETWEEN 6 AND n - 7
                   THEN (sum(y) OVER (months ROWS BETWEEN 6 PRECEDING AND 5 FOLLOWING)
                         + sum(y) OVER (months ROWS BETWEEN 5 PRECEDING AND 6 FOLLOWING)) / 24
              END AS trend
    FROM series WINDOW months AS (PARTITION BY brand ORDER BY t)
),
effects AS (
    SELECT brand AS own_brand, month(period) AS own_month,
           avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY brand) AS seasonal
    FROM smoothed GROUP BY brand, own_month
)
SELECT brand, period, y, trend, seasonal, y - trend - seasonal AS residual
FROM smoothed JOIN effects ON own_brand IS NOT DISTINCT FROM brand AND own_month = month(period)
"""


def anomaly_cte(key: str, n: int) -> str:
    """Build the ``judged`` CTE, which scores each ``series`` row against the prior ``n`` rows."""
    return f"""
baselines AS (
    SELECT *, min(y) OVER previous = max(y) OVER previous AS is_flat, max(y) OVER previous AS level,
           CASE WHEN t >= {n} THEN avg(y) OVER previous END AS baseline_mean,
           CASE WHEN t < {n} THEN NULL WHEN is_flat THEN 0 ELSE stddev_samp(y) OVER previous END
               AS baseline_stddev
    FROM series
    WINDOW previous AS (PARTITION BY {key} ORDER BY t ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)
),
judged AS (
    SELECT *, (y - baseline_mean) / nullif(baseline_stddev, 0) AS z,
           CASE WHEN t < {n} THEN NULL WHEN is_flat THEN y <> level ELSE abs(z) > 3 END
               AS is_anomaly
    FROM baselines
)
"""


WEEKLY_ANOMALIES = f"""
WITH {series("revenue", "brand", "week")}, {anomaly_cte("brand", 12)}
SELECT brand, period, y, baseline_mean, baseline_stddev, z, is_anomaly FROM judged
"""

LINES_WITH_PROMOTION = f"""
WITH {SALES}
SELECT order_id, product_id, order_date, revenue,
       (SELECT promo_name FROM promotions WHERE order_date BETWEEN start_date AND end_date
        ORDER BY start_date DESC, promo_name LIMIT 1) AS promo_name
FROM sales
"""

PROMOTION_LIFT = f"""
WITH {series("revenue", "category", "day")},
days AS (
    SELECT promo_name, category, y, period >= start_date AS is_promo,
           NOT EXISTS (SELECT 1 FROM promotions o WHERE period BETWEEN o.start_date AND o.end_date)
               AS is_ordinary
    FROM series JOIN promotions ON period BETWEEN start_date - 28 AND end_date
)
SELECT promo_name, category,
       CAST(count(*) FILTER (is_promo) AS INTEGER) AS promo_days,
       CAST(count(*) FILTER (is_ordinary) AS INTEGER) AS baseline_days,
       avg(y) FILTER (is_promo) AS promo_daily, avg(y) FILTER (is_ordinary) AS baseline_daily,
       CASE WHEN baseline_daily > 0 THEN promo_daily / baseline_daily END AS lift
FROM days GROUP BY promo_name, category HAVING promo_days > 0
"""
