"""DuckDB reference queries for :mod:`tillwise.plans.charts`."""

from itertools import product

from tillwise.plans.shop_sql import SALES

AMOUNT_HISTOGRAM = f"""
WITH {SALES},
bins AS (
    SELECT category, CAST(bin AS INTEGER) AS bin,
           CAST(CASE WHEN bin > 0 THEN 500 * (bin - 1) END AS DECIMAL(18,2)) AS bin_low,
           CAST(CASE WHEN bin < 41 THEN 500 * bin END AS DECIMAL(18,2)) AS bin_high
    FROM (SELECT category, unnest(range(42)) AS bin FROM (SELECT DISTINCT category FROM sales))
)
SELECT b.*, count(s.gross) AS lines
FROM bins b
LEFT JOIN sales s ON s.category IS NOT DISTINCT FROM b.category
                 AND (bin_low IS NULL OR gross >= bin_low)
                 AND (bin_high IS NULL OR gross < bin_high)
GROUP BY ALL
"""

AMOUNT_BOXES = f"""
WITH {SALES},
boxes AS (
    SELECT category, order_year,
           quantile_cont(CAST(gross AS DECIMAL(30,6)), [0.25, 0.5, 0.75]) AS q
    FROM sales GROUP BY category, order_year
),
placed AS (
    SELECT b.*, gross,
           gross BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM sales s
    JOIN boxes b ON b.category IS NOT DISTINCT FROM s.category AND b.order_year = s.order_year
    WHERE gross IS NOT NULL
)
SELECT category, order_year, count(*) AS lines, CAST(q[1] AS DOUBLE) AS q1,
       CAST(q[2] AS DOUBLE) AS median, CAST(q[3] AS DOUBLE) AS q3,
       min(gross) FILTER (inside) AS whisker_low, max(gross) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM placed GROUP BY category, order_year, q
"""

_MONTH_CELLS = ", ".join(
    f"sum(revenue) FILTER (month(order_date) = {month}) AS m{month:02d}"
    for month in range(1, 13)
)

REVENUE_BY_YEAR_AND_MONTH = (
    f"WITH {SALES} SELECT order_year, {_MONTH_CELLS} FROM sales GROUP BY 1"
)

MEASURE_CORRELATIONS = f"WITH {SALES}" + "UNION ALL".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pairs,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END
               AS correlation
    FROM sales WHERE {a} IS NOT NULL AND {b} IS NOT NULL
    """
    for a, b in product(
        ("quantity", "gross", "discount", "list_price", "ship_days"), repeat=2
    )
)
