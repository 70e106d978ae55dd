"""DuckDB reference queries for :mod:`tillwise.plans.customers`."""

from tillwise.plans.shop_sql import SALES, series

CUSTOMER_PROFILES = f"""
WITH {SALES},
worth AS (
    SELECT customer_id, segment, min(order_date) AS first_order, max(order_date) AS last_order,
           count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
    FROM sales WHERE customer_id IS NOT NULL GROUP BY ALL
),
gaps AS (
    SELECT customer_id,
           order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM sales)
),
rhythm AS (SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY ALL),
favourites AS (
    SELECT customer_id, category AS top_category
    FROM sales WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(revenue) DESC, category) = 1
)
SELECT * FROM worth JOIN rhythm USING (customer_id) LEFT JOIN favourites USING (customer_id)
"""

RFM_MEASURES = f"""
WITH {SALES}
SELECT customer_id,
       CAST((SELECT last_day FROM coverage) - max(order_date) AS INTEGER) AS recency_days,
       count(DISTINCT order_id) AS orders, sum(revenue) AS revenue
FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

# A value exceeds a quintile boundary if and only if its zero-based rank exceeds the boundary's
# position in sort order.
RFM_SCORES = f"""
WITH placed AS (
    SELECT *, count(*) OVER () - 1 AS top, rank() OVER (ORDER BY recency_days) - 1 AS r,
           rank() OVER (ORDER BY orders) - 1 AS f, rank() OVER (ORDER BY revenue) - 1 AS m
    FROM ({RFM_MEASURES})
)
SELECT customer_id, recency_days, orders, revenue,
       CAST(5 - len([k FOR k IN [1, 2, 3, 4] IF 5 * r > k * top]) AS INTEGER) AS r_score,
       CAST(1 + len([k FOR k IN [1, 2, 3, 4] IF 5 * f > k * top]) AS INTEGER) AS f_score,
       CAST(1 + len([k FOR k IN [1, 2, 3, 4] IF 5 * m > k * top]) AS INTEGER) AS m_score
FROM placed
"""

COHORT_RETENTION = """
WITH cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT cohort, CAST(date_diff('month', cohort, order_date) AS INTEGER) AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM order_lines JOIN cohorts USING (customer_id) GROUP BY cohort, months_since, cohort_size
"""

LIFETIME_VALUE = f"""
WITH {series("revenue", "customer_id", "quarter")},
cohorts AS (
    SELECT customer_id, min(period) AS cohort FROM observed GROUP BY customer_id
    HAVING cohort IN (SELECT period FROM calendar)
)
SELECT cohort, CAST(date_diff('quarter', cohort, period) AS INTEGER) AS quarters_since,
       count(*) AS cohort_size, sum(y) AS revenue,
       sum(revenue) OVER (PARTITION BY cohort ORDER BY period) / count(*) AS value_per_customer
FROM series JOIN cohorts USING (customer_id) WHERE period >= cohort GROUP BY cohort, period
"""

CUSTOMER_FLOW = """
WITH known AS (SELECT * FROM order_lines WHERE customer_id IS NOT NULL),
earlier AS (SELECT customer_id FROM known WHERE year(order_date) = 2023),
later AS (SELECT customer_id FROM known WHERE year(order_date) = 2024)
SELECT customer_id, 'retained' AS flow FROM (FROM earlier INTERSECT FROM later)
UNION ALL SELECT customer_id, 'lost' FROM (FROM earlier EXCEPT FROM later)
UNION ALL SELECT customer_id, 'gained' FROM (FROM later EXCEPT FROM earlier)
"""

REVENUE_BY_BUYER_TYPE = f"""
WITH {SALES},
dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS period FROM sales),
linked AS (
    SELECT *, max(period) OVER (PARTITION BY customer_id ORDER BY period
                                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
                  AS previous
    FROM dated
)
SELECT period,
       CASE WHEN customer_id IS NULL THEN 'guest' WHEN previous IS NULL THEN 'new'
            WHEN date_diff('month', previous, period) > 12 THEN 'reactivated' ELSE 'returning'
       END AS buyer_type,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(revenue) AS revenue,
       sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY period), 0) AS share
FROM linked GROUP BY period, buyer_type
"""
