"""DuckDB reference queries for the results of :mod:`tillwise.plans.forecasts`."""

from tillwise.plans.shop_sql import SALES, series


def _forecast_ctes(key: str, months_back: list[int], horizon: int) -> str:
    """Build CTEs for three models' ``forecasts`` and actuals at each ``months_back`` origin."""
    return f"""
training AS (
    SELECT * FROM (SELECT *, unnest({months_back}) AS back FROM series) WHERE t < n - back
),
positions AS (
    SELECT {key}, n, back, t % 12 AS position, avg(y) AS mean_y, avg(t) AS mean_t,
           CAST(arg_max(y, t) AS DOUBLE) AS latest,
           arg_max(latest, max(t)) OVER fit AS newest, max(max(period)) OVER fit AS origin,
           sum(regr_sxy(y, t)) OVER fit / nullif(sum(regr_sxx(y, t)) OVER fit, 0) AS slope
    FROM training GROUP BY {key}, n, back, position WINDOW fit AS (PARTITION BY {key}, back)
),
steps AS (
    SELECT *, unnest(range(1, {horizon + 1})) AS h
    FROM (SELECT DISTINCT {key}, n, back, origin, newest FROM positions)
),
guesses AS (
    SELECT s.{key}, s.n, s.back, s.origin, s.h, CAST(s.origin + to_months(s.h) AS DATE) AS period,
           unnest(['naive', 'seasonal_naive', 'trend_seasonal']) AS model,
           unnest([s.newest,
                   CASE WHEN s.n - s.back >= 12 THEN p.latest END,
                   CASE WHEN s.n - s.back >= 24
                        THEN p.mean_y + p.slope * (s.n - s.back - 1 + s.h - p.mean_t) END]) AS yhat
    FROM steps s
    LEFT JOIN positions p ON p.{key} IS NOT DISTINCT FROM s.{key} AND p.back = s.back
                         AND p.position = (s.n - s.back - 1 + s.h) % 12
),
forecasts AS (
    SELECT g.*, CAST(s.y AS DOUBLE) AS y
    FROM guesses g
    LEFT JOIN series s ON s.{key} IS NOT DISTINCT FROM g.{key} AND s.period = g.period
)
"""


BEST_BRAND_FORECASTS = f"""
WITH {series("revenue", "brand")}, {_forecast_ctes("brand", [0, 12], 12)},
winners AS (
    SELECT brand, model, sqrt(avg((yhat - y) ** 2)) AS rmse
    FROM forecasts WHERE back = 12 AND n >= 36 GROUP BY brand, model
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY round(rmse, 4), model) = 1
)
SELECT f.brand, w.model, origin, period, h, CASE WHEN n >= 36 THEN yhat END AS yhat,
       rmse AS holdout_rmse
FROM forecasts f LEFT JOIN winners w ON w.brand IS NOT DISTINCT FROM f.brand
WHERE back = 0 AND f.model = coalesce(w.model, 'naive')
"""

PRODUCT_FEATURES = f"""
WITH {series("units", "product_id")}
SELECT product_id, period, t, y, lag(y, 1) OVER months AS lag_1, lag(y, 2) OVER months AS lag_2,
       lag(y, 3) OVER months AS lag_3, lag(y, 12) OVER months AS lag_12,
       (lag_1 + lag_2 + lag_3) / 3 AS mean_3,
       CASE WHEN t >= 12 THEN avg(y) OVER (months ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) END
           AS mean_12,
       sin(2 * pi() * t / 12) AS season_sin, cos(2 * pi() * t / 12) AS season_cos
FROM series WINDOW months AS (PARTITION BY product_id ORDER BY t)
"""

TIME_SPLITS = f"""
WITH {series("units", "brand")}
SELECT s.brand, o.period AS origin, s.period, s.t, s.y,
       CASE WHEN s.t <= o.t THEN 'train' ELSE 'test' END AS split
FROM series s JOIN calendar o ON s.t <= o.t + 6 WHERE o.n - 1 - o.t IN (12, 24, 36)
"""

NAIVE_FORECASTS = f"""
WITH {series("units", "product_id")}, {_forecast_ctes("product_id", [0], 18)}
SELECT product_id, model, origin, period, h, yhat FROM forecasts WHERE model <> 'trend_seasonal'
"""

TREND_SEASONAL_FORECASTS = f"""
WITH {series("revenue", "product_id")}, {_forecast_ctes("product_id", [0], 12)}
SELECT product_id, origin, period, h, yhat FROM forecasts WHERE model = 'trend_seasonal'
"""

# The list of seasonal terms is rotated at each step, so that the next month's term comes first.
HOLT_WINTERS_FORECASTS = f"""
WITH RECURSIVE {series("units", "brand")},
histories AS (
    SELECT brand, max(period) AS origin, list(CAST(y AS DOUBLE) ORDER BY t) AS ys,
           list_avg(ys[1:12]) AS start
    FROM series GROUP BY brand
),
smoothed AS (
    SELECT brand, origin, ys, 12 AS t, start AS level, (list_avg(ys[13:24]) - start) / 12 AS slope,
           [y - start FOR y IN ys[1:12]] AS terms
    FROM histories
    UNION ALL
    SELECT brand, origin, ys, t + 1, updated, 0.1 * (updated - level) + 0.9 * slope,
           terms[2:] || [0.2 * (ys[t + 1] - updated) + 0.8 * terms[1]]
    FROM (SELECT *, 0.3 * (ys[t + 1] - terms[1]) + 0.7 * (level + slope) AS updated
          FROM smoothed WHERE t < len(ys))
)
SELECT brand, origin, CAST(origin + to_months(h) AS DATE) AS period, h,
       CASE WHEN len(ys) >= 24 THEN level + h * slope + terms[h] END AS yhat
FROM (SELECT *, unnest(range(1, 13)) AS h FROM smoothed WHERE t >= len(ys))
"""

# Exponential smoothing as a weighted sum: the first observation takes the remaining weight.
DEMAND_RATE_FORECASTS = f"""
WITH {series("units", "product_id")},
demands AS (
    SELECT *, CASE WHEN t = min(t) OVER own THEN 1 ELSE 0.2 END AS weight,
           row_number() OVER (own ORDER BY t DESC) - 1 AS later_demands
    FROM series WHERE y > 0 WINDOW own AS (PARTITION BY product_id)
),
rates AS (
    SELECT product_id AS own_product,
           sum(weight * 0.8 ** later_demands * y) * sum(weight * 0.8 ** (n - 1 - t)) AS rate
    FROM demands GROUP BY product_id
)
SELECT product_id, period AS origin, CAST(period + to_months(h) AS DATE) AS period, h,
       coalesce(rate, 0) AS yhat
FROM (SELECT *, unnest(range(1, 4)) AS h FROM series WHERE t = n - 1)
LEFT JOIN rates ON own_product IS NOT DISTINCT FROM product_id
"""

FORECAST_INTERVALS = f"""
WITH {series("units", "brand")},
errors AS (
    SELECT a.brand, a.period, a.y, a.h, b.y - a.y AS error
    FROM (SELECT *, unnest(range(1, 7)) AS h FROM series) a
    LEFT JOIN series b ON b.brand IS NOT DISTINCT FROM a.brand AND b.t = a.t + a.h
)
SELECT brand, max(period) AS origin, CAST(origin + to_months(h) AS DATE) AS period, h,
       count(error) AS n, CAST(arg_max(y, errors.period) AS DOUBLE) AS yhat,
       CASE WHEN n >= 12 THEN yhat + quantile_cont(error, 0.1) END AS yhat_low,
       CASE WHEN n >= 12 THEN yhat + quantile_cont(error, 0.9) END AS yhat_high
FROM errors GROUP BY brand, h
"""

TOP_DOWN_FORECASTS = f"""
WITH {series("units", "category")}, {_forecast_ctes("category", [0], 6)},
shares AS (
    SELECT product_id, category, sum(units) / sum(sum(units)) OVER (PARTITION BY category) AS share
    FROM sales JOIN calendar ON period = date_trunc('month', order_date)
    WHERE product_id IS NOT NULL AND t >= n - 12 GROUP BY product_id, category
    HAVING sum(units) > 0
)
SELECT product_id, s.category, period, h, share, f.yhat AS category_yhat, share * f.yhat AS yhat
FROM shares s JOIN forecasts f ON f.category IS NOT DISTINCT FROM s.category
WHERE model = 'trend_seasonal'
"""

BACKTEST_SCORES = f"""
WITH {series("units", "product_id")}, {_forecast_ctes("product_id", [12, 24, 36], 12)},
scores AS (
    SELECT product_id AS own_product, model AS own_model, avg(abs(yhat - y)) AS mae,
           sqrt(avg((yhat - y) ** 2)) AS rmse, avg(yhat - y) AS bias,
           sum(abs(yhat - y)) / nullif(sum(abs(y)), 0) AS wape,
           row_number() OVER (PARTITION BY product_id ORDER BY round(rmse, 6), model) = 1 AS is_best
    FROM forecasts WHERE n >= 60 GROUP BY product_id, model
)
SELECT product_id, model, mae, rmse, bias, wape, is_best
FROM (SELECT product_id, unnest(['naive', 'seasonal_naive', 'trend_seasonal']) AS model
      FROM (SELECT DISTINCT product_id FROM sales))
LEFT JOIN scores ON own_product IS NOT DISTINCT FROM product_id AND own_model = model
"""

PLAN_ACCURACY = f"""
WITH {SALES},
plans AS (
    SELECT * FROM demand_plans
    QUALIFY plan_id = max(plan_id) OVER (
        PARTITION BY product_id, planner, origin_month, target_month)
),
compared AS (
    SELECT p.product_id, planner, coalesce(sum(units), 0) AS actual,
           CAST(planned_units AS DOUBLE) - actual AS error
    FROM plans p
    LEFT JOIN sales s ON s.product_id = p.product_id
                     AND last_day(s.order_date) = last_day(p.target_month)
    WHERE planned_units IS NOT NULL
      AND date_trunc('month', target_month) >= (SELECT first_day FROM coverage)
      AND last_day(target_month) <= (SELECT last_day FROM coverage)
    GROUP BY plan_id, p.product_id, planner, planned_units
)
SELECT product_id, planner, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error ** 2)) AS rmse,
       avg(error) AS bias, sum(abs(error)) / nullif(sum(abs(actual)), 0) AS wape,
       avg(abs(error) / abs(nullif(actual, 0))) AS mape,
       count(*) FILTER (actual = 0) AS mape_skipped
FROM compared GROUP BY product_id, planner
"""
