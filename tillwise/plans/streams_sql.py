"""DuckDB reference queries for the final outputs of :mod:`tillwise.plans.streams`."""

from tillwise.plans.cleaning_sql import AMOUNT, ORDER_DATE
from tillwise.plans.ingestion_sql import FAILED_RECORD_RULES
from tillwise.plans.shop_sql import SALES, series
from tillwise.plans.trends_sql import anomaly_cte

DAILY_TOTALS = f"""
WITH {SALES}
SELECT order_date, category, count(*) AS lines, sum(revenue) AS revenue,
       CAST(sum(units) AS BIGINT) AS units, max(loaded_at) AS last_loaded_at
FROM sales GROUP BY order_date, category
"""

SALES_ALERTS = f"""
WITH {series("revenue", "category", "day")}, {anomaly_cte("category", 28)}
SELECT category, period AS order_date, y, baseline_mean, baseline_stddev,
       CASE WHEN y > baseline_mean THEN 'high' ELSE 'low' END AS direction
FROM judged WHERE is_anomaly AND t < n - 1
"""

ROUTED_RECORDS = f"""
SELECT *, {FAILED_RECORD_RULES} AS failed_rules,
       CASE WHEN len(failed_rules) = 0 THEN 'curated' ELSE 'quarantine' END AS destination
FROM (SELECT DISTINCT extract_id, order_id, revision, {ORDER_DATE} AS order_date, {AMOUNT} AS amount
      FROM order_extracts)
"""

MATCHED_LINES = f"""
WITH {SALES}
SELECT s.order_id, s.product_id, s.loaded_at, s.revenue, h.order_id IS NOT NULL AS is_matched,
       h.sales_channel, (epoch_us(h.loaded_at) - epoch_us(s.loaded_at)) // 1000000 AS wait_seconds
FROM sales s
LEFT JOIN order_headers h ON h.order_id = s.order_id
                         AND abs(epoch_us(h.loaded_at) - epoch_us(s.loaded_at)) <= 86400000000
"""
