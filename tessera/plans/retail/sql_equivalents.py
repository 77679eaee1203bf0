"""DuckDB statements stating what each retail query returns.

They run over the landed tables registered as views under their own names
(``txn_lines``, ``store_details``, ``product_catalog``) and are compared with
the Spark results by the test suite.
"""

from tessera.plans.sql_text import cents, ratio, sale_time, utc_wall_time

TYPED_LINES = f"""
SELECT {sale_time()} AS transaction_date, order_number, sku_number, quantity,
       {cents('cost')} AS cost_per_unit, {cents('price')} AS price_per_unit,
       store_key, cust_key AS customer_key
FROM txn_lines
"""

TYPED_TRANSACTIONS_SQL = TYPED_LINES

LINE_MEASURES_SQL = f"""
WITH l AS ({TYPED_LINES}),
m AS (
  SELECT order_number, sku_number, quantity, price_per_unit, cost_per_unit,
         CAST(quantity * price_per_unit AS DECIMAL(20,2)) AS revenue,
         CAST(quantity * cost_per_unit AS DECIMAL(20,2)) AS line_cost,
         CAST(quantity * (price_per_unit - cost_per_unit) AS DECIMAL(20,2)) AS profit
  FROM l)
SELECT *, CAST({ratio('profit * 100', 'revenue')} AS DECIMAL(20,2)) AS margin_pct FROM m
"""


def _products(threshold: int, order_limit: str) -> str:
    return f"""
WITH l AS ({TYPED_LINES}),
g AS (
  SELECT p.sku_number, p.product_name, p.product_type, p.product_family,
         sum(l.quantity * l.price_per_unit) AS rev, sum(l.quantity) AS units,
         count(DISTINCT l.order_number) AS orders, count(DISTINCT l.store_key) AS stores
  FROM l JOIN product_catalog p ON l.sku_number = p.sku_number
  WHERE l.store_key IS NOT NULL AND l.store_key <> 443
  GROUP BY ALL)
SELECT sku_number, product_name, product_type, product_family,
       CAST(rev AS DOUBLE) AS total_sales_revenue, CAST(units AS BIGINT) AS total_units_sold,
       CAST(orders AS BIGINT) AS total_orders, CAST(stores AS BIGINT) AS stores_sold_in,
       {ratio('rev', 'units')} AS avg_price_per_unit
FROM g WHERE rev > {threshold}
{order_limit}
"""


TOP_PRODUCTS_SQL = _products(
    500000,
    "ORDER BY rev DESC, sku_number NULLS FIRST, product_name NULLS FIRST, "
    "product_type NULLS FIRST, product_family NULLS FIRST LIMIT 10",
)

PRODUCTS_OVER_THRESHOLD_SQL = _products(100000, "")

TOP_REGIONS_SQL = f"""
WITH l AS ({TYPED_LINES}),
g AS (
  SELECT s.store_region,
         sum(l.quantity * (l.price_per_unit - l.cost_per_unit)) AS p,
         sum(l.quantity * l.price_per_unit) AS r,
         sum(l.quantity * l.cost_per_unit) AS c,
         sum(l.quantity) AS units,
         count(DISTINCT l.order_number) AS orders, count(DISTINCT l.store_key) AS stores,
         count(DISTINCT l.customer_key) AS customers
  FROM l JOIN store_details s ON l.store_key = s.store_key
  GROUP BY ALL)
SELECT store_region, CAST(p AS DOUBLE) AS total_profit, CAST(r AS DOUBLE) AS total_revenue,
       CAST(c AS DOUBLE) AS total_cost, {ratio('p * 100', 'r')} AS profit_margin_pct,
       CAST(units AS BIGINT) AS total_units_sold, CAST(orders AS BIGINT) AS total_orders,
       CAST(stores AS BIGINT) AS store_count, CAST(customers AS BIGINT) AS unique_customers
FROM g ORDER BY p DESC NULLS LAST, store_region NULLS FIRST LIMIT 3
"""

SALES_OVERVIEW_SQL = f"""
WITH l AS ({TYPED_LINES}),
a AS (
  SELECT count(*) AS line_count, sum(quantity * price_per_unit) AS total,
         min(transaction_date) AS earliest, max(transaction_date) AS latest FROM l)
SELECT CAST(line_count AS BIGINT) AS line_count, CAST(total AS DOUBLE) AS total_revenue,
       {ratio('total', 'line_count')} AS revenue_per_line, earliest, latest,
       CAST(date_diff('day', earliest::DATE, latest::DATE) AS INTEGER) AS days_span,
       {ratio('line_count', "date_diff('day', earliest::DATE, latest::DATE)")} AS lines_per_day
FROM a
"""

CATALOG_COVERAGE_SQL = f"""
WITH c AS (SELECT DISTINCT sku_number FROM product_catalog WHERE sku_number IS NOT NULL),
s AS (SELECT DISTINCT sku_number FROM txn_lines WHERE sku_number IN (SELECT sku_number FROM c)),
n AS (SELECT (SELECT count(*) FROM c) AS catalog_skus, (SELECT count(*) FROM s) AS sold_skus)
SELECT CAST(catalog_skus AS BIGINT) AS catalog_skus, CAST(sold_skus AS BIGINT) AS sold_skus,
       {ratio('sold_skus * 100', 'catalog_skus')} AS coverage_pct
FROM n
"""

STORES_BY_REGION_SQL = f"""
SELECT store_region, CAST(count(*) AS BIGINT) AS store_count,
       {ratio('count(*) * 100', '(SELECT count(*) FROM store_details)')} AS share_pct
FROM store_details GROUP BY store_region
"""

REGION_REVENUE_SHARE_SQL = f"""
WITH l AS ({TYPED_LINES}),
g AS (SELECT s.store_region, sum(l.quantity * l.price_per_unit) AS r
      FROM l JOIN store_details s ON l.store_key = s.store_key GROUP BY ALL)
SELECT store_region, CAST(r AS DOUBLE) AS revenue,
       {ratio('r * 100', '(SELECT sum(r) FROM g)')} AS share_pct
FROM g
"""

STORE_TOTALS_SQL = f"""
WITH l AS ({TYPED_LINES})
SELECT store_key, CAST(count(*) AS BIGINT) AS line_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(quantity * price_per_unit) AS DOUBLE) AS revenue,
       CAST(sum(quantity * (price_per_unit - cost_per_unit)) AS DOUBLE) AS profit,
       CAST(count(DISTINCT order_number) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS customers
FROM l GROUP BY store_key
"""

DAILY_SALES_SQL = f"""
WITH l AS ({TYPED_LINES})
SELECT transaction_date::DATE AS sale_date, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * price_per_unit) AS DOUBLE) AS revenue
FROM l GROUP BY 1
"""

DATASET_PROFILE_SQL = """
SELECT 'transactions' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM txn_lines
UNION ALL SELECT 'stores', CAST(count(*) AS BIGINT) FROM store_details
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM product_catalog
"""

_TYPED_COLS = [
    "transaction_date", "order_number", "sku_number", "quantity",
    "cost_per_unit", "price_per_unit", "store_key", "customer_key",
]

TRANSACTION_NULL_PROFILE_SQL = (
    f"WITH l AS ({TYPED_LINES}), p AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
        f"CAST(count(*) AS BIGINT) AS row_count FROM l"
        for c in _TYPED_COLS
    )
    + "), t AS (SELECT * FROM p UNION ALL SELECT 'TOTAL', CAST(sum(null_count) AS BIGINT), "
    + "CAST(8 * (SELECT count(*) FROM l) AS BIGINT) FROM p) "
    + f"SELECT column_name, null_count, row_count, {ratio('(row_count - null_count) * 100', 'row_count')} "
    + "AS completeness_pct, CASE WHEN null_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM t"
)

TRANSACTION_RULE_CHECKS_SQL = f"""
WITH l AS ({TYPED_LINES}),
r AS (
  SELECT 'negative_quantity' AS rule, count(*) FILTER (WHERE quantity < 0) AS v FROM l
  UNION ALL SELECT 'negative_price', count(*) FILTER (WHERE price_per_unit < 0) FROM l
  UNION ALL SELECT 'price_below_cost', count(*) FILTER (WHERE price_per_unit < cost_per_unit) FROM l
  UNION ALL SELECT 'negative_cost', count(*) FILTER (WHERE cost_per_unit < 0) FROM l
  UNION ALL SELECT 'future_date', count(*) FILTER (WHERE transaction_date >= TIMESTAMP '2025-01-01 00:00:00') FROM l)
SELECT rule, CAST(v AS BIGINT) AS violations, CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM r
"""

FOREIGN_KEY_CHECK_SQL = """
WITH s AS (
  SELECT 'store' AS relationship, CAST(count(*) AS BIGINT) AS checked,
         CAST(count(*) FILTER (WHERE store_key IS NOT NULL AND store_key NOT IN
              (SELECT store_key FROM store_details WHERE store_key IS NOT NULL)) AS BIGINT) AS orphan_count,
         CAST(count(*) FILTER (WHERE store_key IS NULL) AS BIGINT) AS null_key_count
  FROM txn_lines
  UNION ALL
  SELECT 'product', CAST(count(*) AS BIGINT),
         CAST(count(*) FILTER (WHERE sku_number IS NOT NULL AND sku_number NOT IN
              (SELECT sku_number FROM product_catalog WHERE sku_number IS NOT NULL)) AS BIGINT),
         CAST(count(*) FILTER (WHERE sku_number IS NULL) AS BIGINT)
  FROM txn_lines)
SELECT *, CASE WHEN orphan_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM s
"""

ORPHAN_LINES_SQL = utc_wall_time(
    """
SELECT order_number, sku_number, product_name, quantity, price, store_key, ingested_at
FROM txn_lines t
WHERE sku_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.sku_number = t.sku_number)
""",
    ['ingested_at'],
)

DUPLICATE_LINES_SQL = utc_wall_time(
    """
SELECT date, order_number, sku_number, store_key, quantity, price,
       CAST(count(*) AS BIGINT) AS copies, min(ingested_at) AS first_ingested_at,
       max(ingested_at) AS last_ingested_at
FROM txn_lines
GROUP BY date, order_number, product_name, sku_number, quantity, cost, price, store_key, cust_key, customer_name
HAVING count(*) > 1
""",
    ['first_ingested_at', 'last_ingested_at'],
)

SALES_DATE_RANGE_SQL = f"""
WITH l AS (SELECT date, {sale_time()} AS t FROM txn_lines)
SELECT min(t) AS earliest, max(t) AS latest,
       CAST(date_diff('day', min(t)::DATE, max(t)::DATE) AS INTEGER) AS days_span,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND t IS NULL) AS BIGINT) AS unparsed,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS missing
FROM l
"""

STORE_EXCLUSION_RECONCILE_SQL = """
WITH a AS (
  SELECT CAST(count(*) AS BIGINT) AS total,
         CAST(count(*) FILTER (WHERE store_key IS NOT NULL AND store_key <> 443) AS BIGINT) AS kept,
         CAST(count(*) FILTER (WHERE store_key = 443) AS BIGINT) AS excluded,
         CAST(count(*) FILTER (WHERE store_key IS NULL) AS BIGINT) AS lost_to_null
  FROM txn_lines)
SELECT *, kept + excluded + lost_to_null = total AS balanced FROM a
"""

DIMENSION_KEY_CHECK_SQL = """
SELECT 'store' AS dimension, CAST(store_key AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (store_key, store_name, store_region, store_state, store_city,
                       store_latitude, store_longitude)) = 1 AS identical
FROM store_details WHERE store_key IS NOT NULL GROUP BY store_key HAVING count(*) > 1
UNION ALL
SELECT 'product', sku_number, CAST(count(*) AS BIGINT),
       count(DISTINCT (sku_number, product_name, product_type, product_family)) = 1
FROM product_catalog WHERE sku_number IS NOT NULL GROUP BY sku_number HAVING count(*) > 1
"""

RETAIL_JOB_SQL = f"""
SELECT 'transactions' AS dataset, CAST(count(*) AS BIGINT) AS row_count FROM txn_lines
UNION ALL SELECT 'stores', CAST(count(*) AS BIGINT) FROM store_details
UNION ALL SELECT 'products', CAST(count(*) AS BIGINT) FROM product_catalog
UNION ALL SELECT 'top_products', CAST(count(*) AS BIGINT) FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'top_regions', CAST(count(*) AS BIGINT) FROM ({TOP_REGIONS_SQL})
"""

DEDUPLICATED_LINES_SQL = utc_wall_time(
    """
SELECT date, order_number, product_name, sku_number, quantity, cost, price, store_key, cust_key, customer_name,
       min(ingested_at) AS first_ingested_at, CAST(count(*) AS BIGINT) AS deliveries
FROM txn_lines
GROUP BY date, order_number, product_name, sku_number, quantity, cost, price, store_key, cust_key, customer_name
""",
    ['first_ingested_at'],
)

PRODUCT_NAME_DRIFT_SQL = """
WITH t AS (SELECT sku_number, product_name AS till_name, count(*) AS lines FROM txn_lines
           WHERE sku_number IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2),
c AS (SELECT sku_number, product_name FROM product_catalog WHERE sku_number IS NOT NULL AND product_name IS NOT NULL),
n AS (SELECT sku_number, list_sort(list(DISTINCT product_name)) AS catalog_names FROM c GROUP BY 1)
SELECT t.sku_number, t.till_name, CAST(t.lines AS BIGINT) AS lines, n.catalog_names
FROM t JOIN n ON t.sku_number = n.sku_number
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.sku_number = t.sku_number AND c.product_name = t.till_name)
"""

LANDING_DELAY_PROFILE_SQL = f"""
WITH d AS (SELECT date_diff('day', ({sale_time()})::DATE, CAST(ingested_at AS DATE)) AS delay FROM txn_lines),
b AS (SELECT CASE WHEN delay IS NULL THEN 'unknown' WHEN delay <= -1 THEN 'negative' WHEN delay = 0 THEN 'same day'
                  WHEN delay <= 7 THEN '1-7 days' WHEN delay <= 30 THEN '8-30 days'
                  WHEN delay <= 400 THEN '31-400 days' ELSE 'over 400 days' END AS delay_band FROM d)
SELECT delay_band, CAST(count(*) AS BIGINT) AS lines,
       {ratio('count(*) * 100', '(SELECT count(*) FROM b)')} AS pct
FROM b GROUP BY delay_band
"""


def _skew(key_type: str, column: str) -> str:
    return f"""
SELECT '{key_type}' AS key_type, CAST(rank AS INTEGER) AS rank, key_value, CAST(lines AS BIGINT) AS lines,
       {ratio('lines * 100', '(SELECT count(*) FROM txn_lines)')} AS share_pct
FROM (SELECT CAST({column} AS VARCHAR) AS key_value, count(*) AS lines,
             row_number() OVER (ORDER BY count(*) DESC, CAST({column} AS VARCHAR) ASC NULLS FIRST) AS rank
      FROM txn_lines GROUP BY 1) AS g
WHERE rank <= 10
"""


KEY_SKEW_REPORT_SQL = _skew("store", "store_key") + " UNION ALL " + _skew("sku", "sku_number")

REGION_LABEL_CHECK_SQL = """
SELECT store_region, trim(store_region, ' ') AS trimmed_region, CAST(count(*) AS BIGINT) AS store_rows
FROM store_details WHERE store_region IS NULL OR trim(store_region, ' ') <> store_region
GROUP BY store_region
"""

SALES_FACTS_SQL = f"""
WITH sale AS (SELECT DISTINCT * EXCLUDE ingested_at FROM txn_lines),
l AS (SELECT *, trim(sku_number, ' ') AS sku, {cents('cost')} AS unit_cost, {cents('price')} AS unit_price FROM sale)
SELECT ({sale_time()})::DATE AS sale_date, order_number,
       CASE WHEN sku IN (SELECT trim(sku_number, ' ') FROM product_catalog) THEN sku ELSE 'unknown' END AS product_key,
       CASE WHEN store_key IN (SELECT store_key FROM store_details) THEN store_key ELSE -1 END AS store_key,
       cust_key, quantity, CAST(quantity * unit_price AS DOUBLE) AS revenue,
       CAST(quantity * (unit_price - unit_cost) AS DOUBLE) AS profit
FROM l
"""
