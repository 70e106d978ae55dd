"""Equivalent DuckDB queries for the jobs in :mod:`tillwise.plans.summaries`."""

from tillwise.plans.shop_sql import HEADLINE, SALES

FILTERED_SALES = f"""
WITH {SALES}
SELECT order_id, order_date, customer_id, product_id, category, region_name, quantity, revenue
FROM sales
WHERE order_date >= DATE '2020-04-01' AND order_date < DATE '2024-04-01'
  AND category IN ('Phones', 'Home & Kitchen', 'Décor') AND region_name IN ('South', 'West')
"""

LINES_WITH_CALENDAR = """
SELECT order_id, product_id, order_date,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(week(order_date) AS INTEGER) AS iso_week,
       CAST(isodow(order_date) AS INTEGER) AS iso_weekday,
       isodow(order_date) IN (6, 7) AS is_weekend,
       CAST(year(order_date - INTERVAL 3 MONTH) AS INTEGER) AS fiscal_year
FROM order_lines
"""

HEADLINE_BY_PERIOD = f"WITH {SALES}" + "UNION ALL".join(f"""
    SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', order_date) AS DATE) AS period, category,
           {HEADLINE},
           period >= (SELECT first_day FROM coverage)
               AND period + INTERVAL 1 {grain} <= (SELECT last_day + 1 FROM coverage) AS is_complete
    FROM sales GROUP BY period, category
    """ for grain in ("day", "week", "month", "quarter", "year"))

PRODUCT_ROLLUP = f"""
WITH {SALES}
SELECT CAST(grouping(category, brand, product_id) AS INTEGER) AS level, category, brand, product_id,
       sum(revenue) AS revenue, CAST(sum(units) AS BIGINT) AS units
FROM sales GROUP BY ROLLUP (category, brand, product_id) HAVING count(*) > 0
"""

KPIS_BY_SEGMENT_AND_CHANNEL = f"""
WITH {SALES}
SELECT *, revenue / orders AS avg_order_value,
       revenue / nullif(customers, 0) AS revenue_per_customer
FROM (SELECT segment, sales_channel, {HEADLINE} FROM sales GROUP BY segment, sales_channel)
"""

DASHBOARD_CUBE = f"""
WITH {SALES}
SELECT *, revenue / orders AS avg_order_value
FROM (
    SELECT CAST(grouping(order_year, category, region_name) AS INTEGER) AS level,
           order_year, category, region_name, {HEADLINE}
    FROM sales GROUP BY CUBE (order_year, category, region_name) HAVING count(*) > 0
)
"""

DISCOUNT_BANDS = f"""
WITH {SALES}
SELECT category,
       CAST(len([edge FOR edge IN [0, 0.05, 0.10, 0.20, 0.30, 0.50, 1.00]
                 IF edge <= coalesce(discount, 0)]) AS INTEGER) AS band,
       count(*) AS lines, avg(quantity) AS mean_quantity, sum(revenue) AS revenue,
       sum(coalesce(gross, 0)) - sum(revenue) AS discount_given
FROM sales GROUP BY category, band
"""

SHIPPING_AND_RETURNS = f"""
WITH {SALES}
SELECT order_year, region_name, count(*) AS lines,
       count(*) FILTER (ship_date IS NULL) AS unshipped,
       count(*) FILTER (ship_date < order_date) AS impossible,
       quantile_cont(ship_days, 0.5) FILTER (ship_days >= 0) AS median_days,
       quantile_cont(ship_days, 0.9) FILTER (ship_days >= 0) AS p90_days,
       avg(CAST(returned AS INTEGER)) AS return_rate
FROM sales GROUP BY order_year, region_name
"""

DASHBOARD_PAGE = f"""
WITH {SALES},
kept AS (
    SELECT * FROM sales
    WHERE order_date >= DATE '2022-04-15' AND order_date < DATE '2025-04-15'
      AND category IN ('Clothing', 'Grocery', 'Sports, Outdoors')
      AND region_name IN ('North', 'West')
),
best AS (
    SELECT product_id FROM kept GROUP BY product_id ORDER BY sum(revenue) DESC, product_id LIMIT 10
),
labelled AS (
    SELECT 'total' AS panel, 'all' AS label, * FROM kept
    UNION ALL SELECT 'month', strftime(order_date, '%Y-%m'), * FROM kept
    UNION ALL SELECT 'category', category, * FROM kept
    UNION ALL SELECT 'top_product', CAST(product_id AS VARCHAR), * FROM kept
              WHERE product_id IN (FROM best)
    UNION ALL SELECT 'amount_bin', CAST(CAST(floor(gross / 500) AS BIGINT) * 500 AS VARCHAR), *
              FROM kept
)
SELECT panel, label, count(*) AS lines, {HEADLINE} FROM labelled GROUP BY panel, label
"""
