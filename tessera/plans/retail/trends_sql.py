"""DuckDB statements that state what the reports in ``trends`` return."""

from __future__ import annotations

from tessera.plans.sql_text import cents, sale_time

_LINES = f"""WITH lines AS (
    SELECT {sale_time()} AS t, order_number, sku_number, store_key, cust_key,
           quantity * ({cents('price')} * 100)::BIGINT AS r,
           quantity * (({cents('price')} - {cents('cost')}) * 100)::BIGINT AS p,
           {cents('price')} < {cents('cost')} AS below
    FROM txn_lines)"""

REGION_MONTH_TREND_SQL = f"""{_LINES}, months AS (
    SELECT store_region, date_trunc('month', t)::DATE AS month, sum(r)::BIGINT AS r, sum(p)::BIGINT AS p
    FROM lines JOIN store_details USING (store_key) WHERE t IS NOT NULL GROUP BY ALL)
SELECT m.store_region, m.month, m.r / 100 AS revenue, m.p / 100 AS profit,
       (m.r - b.r)::DOUBLE / nullif(b.r, 0)::DOUBLE * 100 AS month_change_pct,
       (m.r - y.r)::DOUBLE / nullif(y.r, 0)::DOUBLE * 100 AS year_change_pct
FROM months m
LEFT JOIN months b ON b.store_region IS NOT DISTINCT FROM m.store_region AND b.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.store_region IS NOT DISTINCT FROM m.store_region AND y.month = m.month - INTERVAL 12 MONTH"""

CUSTOMER_COHORTS_SQL = f"""{_LINES}, bought AS (
    SELECT DISTINCT cust_key, date_trunc('month', t)::DATE AS month FROM lines WHERE t IS NOT NULL AND cust_key IS NOT NULL
), cohorts AS (
    SELECT *, min(month) OVER (PARTITION BY cust_key) AS cohort_month FROM bought
), sizes AS (SELECT cohort_month, count(DISTINCT cust_key) AS cohort_size FROM cohorts GROUP BY 1)
SELECT *, active_customers / cohort_size AS retention FROM (
    SELECT cohort_month, datediff('month', cohort_month, month)::INT AS months_since, cohort_size, count(*) AS active_customers
    FROM cohorts JOIN sizes USING (cohort_month) GROUP BY ALL)"""

LOSS_LEADER_REVIEW_SQL = f"""{_LINES}, orders AS (
    SELECT order_number, sum(p) > 0 AS profitable FROM lines WHERE order_number IS NOT NULL GROUP BY 1)
SELECT sku_number, count(*) AS line_count, count(*) FILTER (below) AS below_cost_lines,
       -sum(p) FILTER (below)::BIGINT / 100 AS loss,
       count(DISTINCT order_number) FILTER (below) AS loss_orders,
       count(DISTINCT order_number) FILTER (below AND profitable) AS profitable_orders
FROM lines LEFT JOIN orders USING (order_number)
WHERE sku_number IS NOT NULL GROUP BY 1 HAVING count(*) FILTER (below) > 0"""

PRODUCT_PAIRS_SQL = """WITH baskets AS (
    SELECT DISTINCT order_number, sku_number FROM txn_lines WHERE order_number IS NOT NULL AND sku_number IS NOT NULL
), per_sku AS (SELECT sku_number, count(*) AS orders FROM baskets GROUP BY 1)
SELECT a.sku_number AS sku_a, b.sku_number AS sku_b, count(*) AS orders_together, x.orders AS orders_a, y.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_number) FROM baskets) / (x.orders * y.orders) AS lift
FROM baskets a JOIN baskets b ON a.order_number = b.order_number AND a.sku_number < b.sku_number
JOIN per_sku x ON x.sku_number = a.sku_number JOIN per_sku y ON y.sku_number = b.sku_number
GROUP BY a.sku_number, b.sku_number, x.orders, y.orders"""
