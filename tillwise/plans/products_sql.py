"""DuckDB reference queries for :mod:`tillwise.plans.products`."""

from tillwise.plans.shop_sql import SALES, series

_ABC_CLASS = """
    CASE WHEN 100 * before < 80 * total THEN 'A'
         WHEN 100 * before < 95 * total THEN 'B' ELSE 'C' END
"""

ABC_CLASSES = f"""
WITH {SALES},
totals AS (
    SELECT product_id, category, sum(revenue) AS y FROM sales WHERE product_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(y) OVER best_first - y AS before,
           sum(y) OVER (PARTITION BY category) AS total
    FROM totals WINDOW best_first AS (PARTITION BY category ORDER BY y DESC, product_id)
)
SELECT product_id, category, y AS revenue, rank_no,
       CASE WHEN total > 0 THEN before / total END AS share_before,
       CASE WHEN total > 0 THEN {_ABC_CLASS} END AS abc_class
FROM ranked
"""

ABC_MIGRATION = f"""
WITH {series("revenue", "product_id", "year")},
ranked AS (
    SELECT *, sum(y) OVER (PARTITION BY t, y > 0 ORDER BY y DESC, product_id) - y AS before,
           sum(y) OVER (PARTITION BY t, y > 0) AS total,
           CASE WHEN y > 0 THEN {_ABC_CLASS} ELSE 'none' END AS class
    FROM series WHERE product_id IS NOT NULL
)
SELECT CAST(year(b.period) AS INTEGER) AS order_year, a.class AS class_before,
       b.class AS class_after, count(*) AS products, sum(b.y - a.y) AS revenue_change
FROM ranked a JOIN ranked b ON b.product_id = a.product_id AND b.t = a.t + 1
WHERE a.y > 0 OR b.y > 0 GROUP BY ALL
"""

BEST_AND_WORST_PRODUCTS = f"WITH {SALES}" + "UNION ALL".join(f"""
    SELECT order_year, category, '{side}' AS side,
           CAST(row_number() OVER (PARTITION BY order_year, category
                                   ORDER BY sum(revenue) {direction}, product_id) AS INTEGER)
               AS rank_no,
           product_id, sum(revenue) AS revenue
    FROM sales WHERE product_id IS NOT NULL GROUP BY order_year, category, product_id
    QUALIFY rank_no <= 10
    """ for side, direction in (("best", "DESC"), ("worst", "ASC")))

TOP_MOVERS = f"""
WITH {SALES},
changes AS (
    SELECT product_id, coalesce(sum(revenue) FILTER (order_year = 2023), 0) AS revenue_before,
           coalesce(sum(revenue) FILTER (order_year = 2024), 0) AS revenue_after,
           revenue_after - revenue_before AS revenue_change
    FROM sales WHERE product_id IS NOT NULL AND order_year IN (2023, 2024) GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY abs(revenue_change) DESC, product_id) AS INTEGER)
           AS rank_no, *
FROM changes QUALIFY rank_no <= 100
"""

PRICE_VOLUME_BRIDGE = f"""
WITH {series("revenue", "product_id, category", "year")},
years AS (
    SELECT a.*, coalesce(sum(s.units), 0) AS units
    FROM series a
    LEFT JOIN sales s ON s.product_id IS NOT DISTINCT FROM a.product_id
                     AND s.order_year = year(a.period)
    GROUP BY ALL
),
pairs AS (
    SELECT b.category, CAST(year(b.period) AS INTEGER) AS order_year,
           a.y AS r0, b.y AS r1, a.units AS u0, b.units AS u1,
           b.product_id IS NOT NULL AND a.units > 0 AND b.units > 0 AS continues
    FROM years a JOIN years b ON b.product_id IS NOT DISTINCT FROM a.product_id AND b.t = a.t + 1
)
SELECT category, order_year, sum(r0) AS revenue_before, sum(r1) AS revenue_after,
       coalesce(sum((u1 - u0) * (r0 / u0)) FILTER (continues), 0) AS volume_effect,
       coalesce(sum((r1 / u1 - r0 / u0) * u1) FILTER (continues), 0) AS price_effect,
       coalesce(sum(r1 - r0) FILTER (NOT continues), 0) AS range_effect
FROM pairs GROUP BY category, order_year
"""

PRODUCT_PAIRS = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       a.orders AS orders_a, b.orders AS orders_b,
       count(*) / a.orders AS confidence_a_to_b, count(*) / b.orders AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.orders * b.orders) AS lift
FROM items a JOIN items b ON b.order_id = a.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""

DEMAND_CLASSES = f"""
WITH {series("units", "product_id")}
SELECT product_id, count(*) AS demand_periods, (n - min(t)) / count(*) AS mean_interval,
       var_pop(y) / avg(y) ** 2 AS size_variation,
       ['smooth', 'erratic', 'intermittent', 'lumpy'][
           1 + CAST(round(size_variation, 12) > 0.49 AS INT) + 2 * CAST(mean_interval > 1.32 AS INT)
       ] AS demand_class
FROM series WHERE y > 0 GROUP BY product_id, n
"""

DISCOUNT_ELASTICITY = f"""
WITH {SALES},
centred AS (
    SELECT category, product_id, ln(1 - discount) - avg(ln(1 - discount)) OVER own AS x,
           ln(quantity) - avg(ln(quantity)) OVER own AS y
    FROM sales WHERE product_id IS NOT NULL AND quantity > 0 AND discount >= 0 AND discount < 1
    WINDOW own AS (PARTITION BY product_id)
)
SELECT category, count(DISTINCT product_id) AS products, count(*) AS lines,
       CASE WHEN sum(x * x) > 1e-20 THEN sum(x * y) / sum(x * x) END AS elasticity,
       sqrt(abs(sum(y * y) - elasticity * sum(x * y))
            / nullif((lines - products - 1) * sum(x * x), 0)) AS standard_error
FROM centred GROUP BY category
"""

LIFE_CYCLES = f"""
WITH {series("units", "product_id")}
SELECT category, date_diff('month', launch_date, c.period) AS months_since_launch,
       count(*) AS products, CAST(coalesce(sum(y), 0) AS BIGINT) AS units,
       units / count(*) AS units_per_product
FROM products p JOIN calendar c ON launch_date <= last_day(c.period)
LEFT JOIN observed o ON o.product_id = p.product_id AND o.period = c.period
GROUP BY category, months_since_launch
"""

NET_REVENUE = f"""
WITH {SALES},
members AS (
    SELECT order_year, revenue AS amount, returned,
           unnest(['category', 'brand', 'product']) AS dimension,
           unnest([category, brand, CAST(product_id AS VARCHAR)]) AS member
    FROM sales
),
totals AS (
    SELECT order_year, dimension, member, sum(amount) AS revenue,
           coalesce(sum(amount) FILTER (returned), 0) AS returned_revenue,
           coalesce(sum(amount) FILTER (returned IS NULL), 0) AS unknown_revenue
    FROM members GROUP BY ALL
)
SELECT *, revenue - returned_revenue AS net_revenue,
       CASE WHEN revenue > unknown_revenue
            THEN CAST(returned_revenue AS DOUBLE) / CAST(revenue - unknown_revenue AS DOUBLE)
       END AS loss_rate,
       rank() OVER (PARTITION BY order_year, dimension ORDER BY returned_revenue DESC) AS rank_no
FROM totals
"""
