"""Equivalent DuckDB queries for the jobs in :mod:`tillwise.plans.upkeep`."""

from tillwise.plans.cleaning_sql import AMOUNT, NEWEST_RECORDS, ORDER_DATE
from tillwise.plans.shop_sql import HEADLINE, SALES

MERGED_ORDERS = f"""
SELECT order_id, extract_id, revision, {ORDER_DATE} AS order_date, {AMOUNT} AS amount,
       CAST(year(order_date) AS INTEGER) AS order_year
FROM ({NEWEST_RECORDS}) WHERE order_id IS NOT NULL
"""

REFRESHED_MONTHS = f"""
WITH {SALES}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS period, category, {HEADLINE},
       max(max(loaded_at)) OVER (PARTITION BY period) >= TIMESTAMPTZ '2024-11-05 00:00:00+00'
           AS was_refreshed
FROM sales GROUP BY period, category
"""
