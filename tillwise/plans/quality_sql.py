"""DuckDB reference queries for :mod:`tillwise.plans.quality`."""

from tillwise.plans.shop_sql import SALES

VALIDATED_LINES = """
SELECT order_id, product_id, order_date, ship_date, quantity, gross, discount,
       [name FOR name IN [
           CASE WHEN year(order_date) NOT BETWEEN 2015 AND 2025 THEN 'date_in_range' END,
           CASE WHEN (discount BETWEEN 0 AND 1) IS NOT TRUE THEN 'discount_in_range' END,
           CASE WHEN (gross > 0) IS NOT TRUE THEN 'gross_positive' END,
           CASE WHEN product_id IS NULL THEN 'has_product' END,
           CASE WHEN (quantity > 0) IS NOT TRUE THEN 'quantity_positive' END,
           CASE WHEN (ship_date >= order_date) IS NOT TRUE THEN 'ships_after_order' END
       ] IF name IS NOT NULL] AS failed_rules,
       len(failed_rules) = 0 AS is_valid
FROM order_lines
"""

_NUMERIC = ("order_id", "customer_id", "product_id", "quantity", "gross", "discount")

COLUMN_PROFILES = "UNION ALL".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count,
           CAST({f"min({name})" if name in _NUMERIC else "NULL"} AS DECIMAL(38,4)) AS min_value,
           CAST({f"max({name})" if name in _NUMERIC else "NULL"} AS DECIMAL(38,4)) AS max_value
    FROM order_lines
    """ for name in (*_NUMERIC, "order_date", "ship_date", "returned", "loaded_at"))

UNMATCHED_IDS = "UNION ALL".join(
    f"""
    SELECT '{check}' AS check_name, {key} AS unmatched_id, count(*) AS row_count
    FROM {source_table} a WHERE NOT EXISTS (SELECT 1 FROM {ref_table} b WHERE b.{key} = a.{key})
    GROUP BY {key}
    """
    for check, key, source_table, ref_table in (
        ("line_without_header", "order_id", "order_lines", "order_headers"),
        ("header_without_lines", "order_id", "order_headers", "order_lines"),
        ("unknown_product", "product_id", "order_lines", "products"),
        ("product_never_sold", "product_id", "products", "order_lines"),
        ("unknown_customer", "customer_id", "order_lines", "customer_accounts"),
        ("customer_never_ordered", "customer_id", "customer_accounts", "order_lines"),
    )
)

ORDER_PROBLEMS = f"""
WITH {SALES},
summed AS (SELECT order_id, count(*) AS n, sum(revenue) AS line_revenue FROM sales GROUP BY ALL),
compared AS (
    SELECT *, order_total - coalesce(delivery_fee, 0) - line_revenue AS difference
    FROM summed FULL JOIN order_headers USING (order_id)
)
SELECT order_id,
       CASE WHEN placed_at IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN order_total IS NULL THEN 'no_total' WHEN abs(difference) > 0.01 THEN 'mismatch'
       END AS problem,
       coalesce(n, 0) AS lines, line_revenue, order_total, difference
FROM compared WHERE problem IS NOT NULL
"""
