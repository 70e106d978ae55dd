"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against."""

# CTEs for the order lines with their measures and dimension attributes, and their date range.
SALES = """
sales AS (
    SELECT l.*,
           CAST(CAST(coalesce(l.gross, 0) AS DECIMAL(28,2)) * (1 - coalesce(l.discount, 0.00))
                AS DECIMAL(38,4)) AS revenue,
           coalesce(l.quantity, 0) AS units,
           CAST(year(l.order_date) AS INTEGER) AS order_year,
           l.ship_date - l.order_date AS ship_days,
           h.order_id IS NOT NULL AS has_header, h.sales_channel,
           p.category, p.brand, p.list_price, c.segment, c.state_id, s.state_name, s.region_name
    FROM order_lines l
    LEFT JOIN order_headers h ON h.order_id = l.order_id
    LEFT JOIN products p ON p.product_id = l.product_id
    LEFT JOIN customer_accounts c ON c.customer_id = l.customer_id
    LEFT JOIN states s ON s.state_id = c.state_id
),
coverage AS (SELECT min(order_date) AS first_day, max(order_date) AS last_day FROM order_lines)
"""

HEADLINE = """
    sum(revenue) AS revenue, CAST(sum(units) AS BIGINT) AS units,
    count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
"""


def series(measure: str, keys: str, grain: str = "month", partial: bool = False) -> str:
    """Build the CTEs for a zero-filled time series.

    Includes ``SALES``, a ``calendar`` of ``n`` periods indexed by ``t``, and the final ``series``.
    """
    key_columns = keys.split(", ")
    join_condition = " AND ".join(
        f"o.{name} IS NOT DISTINCT FROM g.{name}" for name in key_columns
    )
    return f"""{SALES},
touched AS (
    SELECT CAST(unnest(generate_series(date_trunc('{grain}', first_day), last_day,
                                       INTERVAL 1 {grain})) AS DATE) AS period, first_day, last_day
    FROM coverage
),
flagged AS (
    SELECT period,
           period >= first_day AND period + INTERVAL 1 {grain} <= last_day + 1 AS is_complete
    FROM touched
),
calendar AS (
    SELECT *, row_number() OVER (ORDER BY period) - 1 AS t, count(*) OVER () AS n
    FROM flagged WHERE is_complete OR {partial}
),
observed AS (
    SELECT {keys}, CAST(date_trunc('{grain}', order_date) AS DATE) AS period,
           CAST(sum({measure}) AS {"BIGINT" if measure == "units" else "DECIMAL(38,4)"}) AS y
    FROM sales GROUP BY ALL
),
grid AS (
    SELECT {keys}, unnest((SELECT list(calendar) FROM calendar), recursive := true)
    FROM (SELECT DISTINCT {keys} FROM sales)
),
series AS (
    SELECT g.*, o.y AS y_null, coalesce(o.y, 0) AS y
    FROM grid g LEFT JOIN observed o ON {join_condition} AND o.period = g.period
)
"""
