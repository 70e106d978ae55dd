"""DuckDB reference queries for :mod:`tillwise.plans.cleaning`."""

from tillwise.plans.shop_sql import SALES

_DATE_SHAPES = {
    "yyyy-MM-dd": ("[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    "dd/MM/yyyy": ("[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
    "dd-MM-yyyy": ("[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
}
_DATE_BY_FORMAT = {
    name: f"""CASE WHEN regexp_full_match(trim(date_raw, ' '), '{regex}')
                    AND NOT contains(date_raw, '0000')
                   THEN CAST(try_strptime(trim(date_raw, ' '), '{strptime_format}') AS DATE) END"""
    for name, (regex, strptime_format) in _DATE_SHAPES.items()
}
_FORMAT_CASES = " ".join(
    f"WHEN {d} IS NOT NULL THEN '{n}'" for n, d in _DATE_BY_FORMAT.items()
)
_BARE_AMOUNT = r"""
    regexp_replace(regexp_replace(amount_raw, '₹|Rs\.|INR', '', 'g'), '[, ]', '', 'g')
"""

ORDER_DATE = f"coalesce({', '.join(_DATE_BY_FORMAT.values())})"
AMOUNT = rf"""
    CASE WHEN regexp_full_match({_BARE_AMOUNT}, '[+-]?[0-9]{{1,15}}(\.[0-9]+)?')
         THEN CAST({_BARE_AMOUNT} AS DECIMAL(18,2)) END
"""


def clean_label(column: str) -> str:
    """Build a SQL expression that normalizes a label and applies its alias mapping, if any."""
    normalized = (
        f"nullif(upper(regexp_replace(trim({column}, ' '), ' +', ' ', 'g')), '')"
    )
    alias = f"(SELECT clean_label FROM label_aliases WHERE raw_label = {normalized})"
    return f"coalesce({alias}, {normalized})"


PARSED_DATES = f"""
SELECT extract_id, date_raw, {ORDER_DATE} AS order_date, CASE {_FORMAT_CASES} END AS matched_format
FROM order_extracts
"""

PARSED_AMOUNTS = (
    f"SELECT extract_id, amount_raw, {AMOUNT} AS amount FROM order_extracts"
)

STANDARD_PRIORITIES = f"""
SELECT extract_id, priority_raw, {clean_label("priority_raw")} AS priority FROM order_extracts
"""

NEWEST_RECORDS = """
SELECT * FROM order_extracts WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY revision DESC NULLS LAST, extract_id DESC) = 1
UNION ALL
SELECT DISTINCT * FROM order_extracts WHERE order_id IS NULL
"""

IMPUTED_LINES = f"""
WITH {SALES},
modes AS (
    SELECT product_id AS mode_product, quantity AS mode_quantity
    FROM sales WHERE quantity IS NOT NULL GROUP BY product_id, quantity
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, quantity) = 1
),
fills AS (
    SELECT sales.*,
           coalesce(median(CAST(gross AS DOUBLE)) OVER own,
                    median(CAST(gross AS DOUBLE)) OVER ()) AS usual_gross,
           coalesce(mode_quantity,
                    (SELECT quantity FROM sales WHERE quantity IS NOT NULL
                     GROUP BY quantity ORDER BY count(*) DESC, quantity LIMIT 1)) AS usual_quantity,
           coalesce(avg(ship_days) OVER own, avg(ship_days) OVER ()) AS usual_days
    FROM sales LEFT JOIN modes ON mode_product IS NOT DISTINCT FROM product_id
    WINDOW own AS (PARTITION BY product_id)
)
SELECT order_id, product_id,
       coalesce(CAST(gross AS DOUBLE), usual_gross) AS gross,
       coalesce(quantity, usual_quantity) AS quantity,
       coalesce(ship_days, usual_days) AS ship_days,
       coalesce(discount, 0.00) AS discount,
       gross IS NULL AND usual_gross IS NOT NULL AS gross_imputed,
       quantity IS NULL AND usual_quantity IS NOT NULL AS quantity_imputed,
       ship_days IS NULL AND usual_days IS NOT NULL AS ship_days_imputed,
       discount IS NULL AS discount_imputed
FROM fills
"""

CAPPED_OUTLIERS = f"""
WITH {SALES},
quartiles AS (
    SELECT category AS own_category,
           quantile_cont(CAST(gross AS DECIMAL(30,6)), 0.25) AS q1,
           quantile_cont(CAST(gross AS DECIMAL(30,6)), 0.75) AS q3
    FROM sales GROUP BY category
),
fenced AS (
    SELECT sales.*, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM sales JOIN quartiles ON own_category IS NOT DISTINCT FROM category
)
SELECT order_id, product_id, category, gross,
       CAST(low AS DOUBLE) AS lower_fence, CAST(high AS DOUBLE) AS upper_fence,
       coalesce(gross NOT BETWEEN low AND high, false) AS is_outlier,
       CAST(CASE WHEN gross < low THEN low WHEN gross > high THEN high ELSE gross END AS DOUBLE)
           AS gross_capped
FROM fenced
"""

# DuckDB divides decimals as doubles, so amounts are rounded using integer cents.
REPAIRED_LINES = """
WITH lines AS (
    SELECT *, year(order_date) AS order_year,
           CAST(CAST(gross AS DECIMAL(30,2)) * 100 AS HUGEINT) AS cents
    FROM order_lines
),
prices AS (
    SELECT product_id, order_year,
           list_sort(list((2 * cents + quantity) // (2 * quantity)))[(count(*) + 1) // 2] AS usual
    FROM lines WHERE cents > 0 AND quantity > 0 GROUP BY ALL
),
diagnosed AS (
    SELECT *,
           CASE WHEN (usual > 0) IS NOT TRUE THEN NULL
                WHEN quantity > 0 AND cents BETWEEN 50 * usual * quantity AND 200 * usual * quantity
                    THEN 'decimal_point'
                WHEN quantity > 0 AND coalesce(cents, 0) = 0 THEN 'gross'
                WHEN cents > 0 AND coalesce(quantity, 0) = 0 THEN 'quantity' END AS repair
    FROM lines LEFT JOIN prices USING (product_id, order_year)
),
mended AS (
    SELECT *,
           CASE repair WHEN 'decimal_point' THEN (cents + 50) // 100
                       WHEN 'gross' THEN usual * quantity ELSE cents END AS final_cents,
           CASE repair WHEN 'quantity' THEN greatest((2 * cents + usual) // (2 * usual), 1)
                       ELSE quantity END AS units
    FROM diagnosed
)
SELECT order_id, product_id, order_date, CAST(units AS BIGINT) AS quantity,
       CAST(CAST(final_cents AS DECIMAL(30,0)) * 0.01 AS DECIMAL(38,2)) AS gross,
       CAST(CAST(usual AS DECIMAL(30,0)) * 0.01 AS DECIMAL(18,2)) AS usual_price, repair,
       CASE WHEN final_cents > 0 AND units > 0 THEN 'curated' ELSE 'quarantine' END AS destination
FROM mended
"""
