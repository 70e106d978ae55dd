"""DuckDB reference queries for the results of :mod:`tillwise.plans.ingestion`."""

from tillwise.plans.cleaning_sql import AMOUNT, ORDER_DATE, clean_label
from tillwise.plans.shop_sql import SALES

_CSV_RECORDS = """
split AS (
    SELECT file_name, layout, raw_line,
           [nullif(CASE WHEN starts_with(field, '"')
                        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                        ELSE field END, '')
            FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*(?:"|$)|[^,]*)', 1)]
               AS fields,
           CASE layout
               WHEN 1 THEN ['order_id', 'date_raw', 'amount_raw']
               WHEN 2 THEN ['order_id', 'revision', 'date_raw', 'amount_raw', 'priority_raw']
               WHEN 3 THEN ['date_raw', 'order_id', 'revision', 'priority_raw', 'amount_raw',
                            'note']
           END AS names,
           coalesce(len(fields) = len(names), false) AS fits,
           CASE WHEN fits THEN map(names, fields) END AS record
    FROM csv_lines WHERE line_no <> 1 AND trim(raw_line, ' ') <> ''
),
csv_records AS (
    SELECT file_name, record['order_id'] AS order_id, record['revision'] AS revision,
           record['date_raw'] AS date_raw, record['amount_raw'] AS amount_raw,
           record['priority_raw'] AS priority_raw, record['note'] AS note,
           CASE WHEN NOT fits THEN raw_line END AS corrupt_record, layout
    FROM split
)
"""

FAILED_RECORD_RULES = """
    [name FOR name IN [
        CASE WHEN (amount > 0) IS NOT TRUE THEN 'amount_positive' END,
        CASE WHEN (year(order_date) BETWEEN 2015 AND 2025) IS NOT TRUE THEN 'date_in_range' END,
        CASE WHEN order_id IS NULL THEN 'has_order_id' END] IF name IS NOT NULL]
"""

CHECKED_LINES = "SELECT * FROM order_lines"

RAW_CSV_RECORDS = f"WITH {_CSV_RECORDS} SELECT * EXCLUDE (layout) FROM csv_records"

UNIONED_EXTRACTS = f"""
WITH {_CSV_RECORDS}
SELECT 'feed' AS extract_kind, CAST(order_id AS VARCHAR) AS order_id,
       CAST(revision AS VARCHAR) AS revision, date_raw, amount_raw, priority_raw, note, received_at
FROM order_extracts
UNION ALL
SELECT 'csv_' || layout, order_id, revision, date_raw, amount_raw, priority_raw, note, NULL
FROM csv_records WHERE corrupt_record IS NULL
"""

# DuckDB interpolates medians as doubles, so the two middle values are averaged explicitly.
CLEANED_ORDERS = f"""
WITH {_CSV_RECORDS},
typed AS (
    SELECT CASE WHEN regexp_full_match(order_id, '[0-9]{{1,18}}')
                THEN CAST(order_id AS BIGINT) END AS order_id,
           CASE WHEN regexp_full_match(revision, '[0-9]{{1,18}}')
                THEN CAST(revision AS BIGINT) END AS revision,
           {ORDER_DATE} AS order_date, {AMOUNT} AS amount, {clean_label("priority_raw")} AS priority
    FROM csv_records WHERE corrupt_record IS NULL
),
kept AS (
    SELECT *, CAST(amount AS DECIMAL(30,2)) AS wide FROM typed
    QUALIFY order_id IS NULL OR 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY revision DESC NULLS LAST, order_date DESC NULLS LAST,
                                       amount DESC NULLS LAST, priority DESC NULLS LAST)
),
filled AS (
    SELECT order_id, revision, order_date, priority, amount AS given,
           coalesce(wide,
                    (quantile_disc(wide, 0.5) OVER own - quantile_disc(-wide, 0.5) OVER own) * 0.5,
                    (quantile_disc(wide, 0.5) OVER () - quantile_disc(-wide, 0.5) OVER ()) * 0.5)
               AS fill
    FROM kept WINDOW own AS (PARTITION BY priority)
),
rounded AS (
    SELECT order_id, revision, order_date, CAST(round(fill, 2) AS DECIMAL(18,2)) AS amount,
           priority, given IS NULL AND fill IS NOT NULL AS was_imputed
    FROM filled
)
SELECT *, {FAILED_RECORD_RULES} AS failed_rules, len(failed_rules) = 0 AS is_valid FROM rounded
"""

SALES_FACT = f"""
WITH {SALES}
SELECT order_id, customer_id, product_id, order_date, ship_date, sales_channel, category, brand,
       segment, state_name, region_name, quantity, gross, discount, revenue, order_year
FROM sales WHERE has_header
"""

STORED_YEARS = f"""
WITH {SALES}
SELECT order_year, CASE WHEN order_year >= 2024 THEN 2 ELSE 1 END AS run_no,
       count(*) AS lines, sum(revenue) AS revenue
FROM sales WHERE order_year >= 2024 OR loaded_at < TIMESTAMPTZ '2024-01-04 00:00:00+00'
GROUP BY order_year
"""
