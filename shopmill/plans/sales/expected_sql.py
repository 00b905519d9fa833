"""DuckDB reference queries over the input tables, used to test the sales jobs."""

from shopmill.plans.catalog.expected_sql import (
    PRICE_HISTORY,
    PRODUCTS,
    IS_VALID_PRICE,
    current_records_sql,
)

SALES = f"""(SELECT id AS order_id, customer_id, created_at AS sold_at, created_at::DATE AS day,
        coalesce(total, 0) AS total, max(created_at::DATE) OVER () - created_at::DATE AS age
    FROM {current_records_sql("order_records")} WHERE status = 'Paid' AND created_at IS NOT NULL)"""

LINES = "(SELECT DISTINCT *, coalesce(qty * price::DECIMAL(24, 2), 0) AS amount FROM order_lines)"

SALE_LINES = f"(SELECT * FROM {LINES} JOIN {SALES} USING (order_id))"

_CALENDAR = f"""(SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM {SALES})"""

_PRODUCT_REVENUE = f"""(SELECT product_id, sum(amount) AS exact FROM {SALE_LINES}
    WHERE product_id IS NOT NULL GROUP BY product_id HAVING exact > 0)"""

_BASKETS = f"""(SELECT DISTINCT order_id, product_id FROM {SALE_LINES}
    WHERE qty > 0 AND product_id IS NOT NULL)"""

SALES_FACT = f"""
SELECT line_id, order_id, day, product_id, p.name AS product_name, p.brand, customer_id, c.segment,
    c.address.nation AS nation, qty, amount::DOUBLE AS amount
FROM {SALE_LINES}
LEFT JOIN {PRODUCTS} p ON p.id = product_id
LEFT JOIN {current_records_sql("customer_records")} c ON c.id = customer_id"""

UPSERT_ORDERS = """
SELECT id, record_no, customer_id, status, created_at, total::DOUBLE AS total,
    count(*) OVER (PARTITION BY id) AS versions,
    first_value(status) OVER (PARTITION BY id ORDER BY record_no) AS first_status,
    date_trunc('month', created_at)::DATE AS order_month
FROM order_records WHERE id IS NOT NULL QUALIFY record_no = max(record_no) OVER (PARTITION BY id)"""

LIST_PRICE_AT_SALE = f"""
SELECT line_id, product_id, sold_at, l.price::DOUBLE AS price, h.price AS list_price,
    l.price::DOUBLE / h.price AS price_ratio
FROM {SALE_LINES} l LEFT JOIN ({PRICE_HISTORY}) h
    ON h.id = product_id AND sold_at >= valid_from AND sold_at < coalesce(valid_to, 'infinity')"""

DAILY_SALES = f"""
SELECT day, count(order_id) AS orders, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(total), 0)::DOUBLE AS revenue, avg(total) AS mean_order,
    coalesce(sum(sum(total)) OVER (ORDER BY day ROWS 6 PRECEDING), 0)::DOUBLE AS revenue_7d
FROM {_CALENDAR} LEFT JOIN {SALES} USING (day) GROUP BY day"""

EXACT_DISTINCT_BUYERS = f"""
SELECT c.day, count(order_id) AS orders_30d, count(DISTINCT customer_id) AS buyers_30d
FROM {_CALENDAR} c LEFT JOIN {SALES} s ON s.day BETWEEN c.day - 29 AND c.day GROUP BY c.day"""

REGION_SALES_ROLLUP = f"""
SELECT CASE grouping(n, r) WHEN 0 THEN 'region' WHEN 1 THEN 'nation' ELSE 'total' END AS level,
    coalesce(n, '*') AS nation, coalesce(r, '*') AS region, count(*) AS orders,
    count(DISTINCT customer_id) AS buyers, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM (SELECT customer_id, total, coalesce(address.nation, 'No especificado') AS n,
          coalesce(address.region.name, 'No especificado') AS r
      FROM {SALES} LEFT JOIN {current_records_sql("customer_records")} ON id = customer_id)
GROUP BY ROLLUP (n, r)"""

TOP_PRODUCTS_PER_CATEGORY = f"""
SELECT category_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY exact DESC, product_id))::INT AS rank,
    product_id, name, exact::DOUBLE AS revenue,
    exact::DOUBLE / sum(exact) OVER (PARTITION BY category_id) AS share
FROM (SELECT id AS product_id, name,
          unnest(list_distinct(list_transform(categories, lambda c: c.id))) AS category_id
      FROM {PRODUCTS})
JOIN {_PRODUCT_REVENUE} USING (product_id) QUALIFY rank <= 5"""

PRODUCT_ABC_CLASSES = f"""
SELECT product_id, exact::DOUBLE AS revenue, rank, through::DOUBLE / overall AS cumulative_share,
    CASE WHEN (through - exact) * 100 < overall * 80 THEN 'A'
         WHEN (through - exact) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, row_number() OVER w AS rank, sum(exact) OVER w AS through,
          sum(exact) OVER () AS overall
      FROM {_PRODUCT_REVENUE} WINDOW w AS (ORDER BY exact DESC, product_id))"""

BEST_SELLERS = f"""
SELECT product_id, count(*) AS lines_estimate, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM {LINES} WHERE product_id IS NOT NULL GROUP BY product_id
QUALIFY lines_estimate * 200 >= total_lines"""

RESTOCK_ALERTS = f"""
SELECT id, name, brand, stock, coalesce(units, 0)::BIGINT AS units_30d,
    CASE WHEN stock <= 0 THEN 0 ELSE 30 * stock / units END::DOUBLE AS days_of_cover
FROM {PRODUCTS}
LEFT JOIN (SELECT product_id AS id, sum(qty) AS units FROM {SALE_LINES}
           WHERE qty > 0 AND age < 30 GROUP BY product_id) USING (id)
WHERE stock_notification AND (stock <= 0 OR stock < units)"""

UNSOLD_STOCK = f"""
SELECT id, name, stock, CASE WHEN {IS_VALID_PRICE} THEN stock * price END AS stock_value, last_sold_at
FROM {PRODUCTS}
LEFT JOIN (SELECT product_id AS id, max(sold_at) AS last_sold_at FROM {SALE_LINES}
           WHERE qty > 0 GROUP BY product_id) USING (id)
WHERE stock > 0
    AND (last_sold_at IS NULL OR last_sold_at < (SELECT max(day) - 179 FROM {SALES}))"""

BOUGHT_TOGETHER = f"""
WITH members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM {_BASKETS})
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
    count(*) / a.support AS confidence_a, count(*) / b.support AS confidence_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.support * b.support) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support HAVING count(*) >= 3"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE members AS MATERIALIZED (
    SELECT * FROM {_BASKETS} QUALIFY count(*) OVER (PARTITION BY product_id) >= 10),
sets AS (
    SELECT order_id, [product_id] AS items, 0::BIGINT AS baskets FROM members
    UNION ALL
    SELECT order_id, list_append(items, product_id),
        count(*) OVER (PARTITION BY items, product_id) AS holders
    FROM sets JOIN members USING (order_id) WHERE product_id > items[-1] QUALIFY holders >= 10)
SELECT DISTINCT array_to_string(items, ',') AS product_ids, len(items)::INT AS size, baskets
FROM sets WHERE len(items) >= 3"""

BUYER_TOTALS = f"""(SELECT customer_id, min(age)::INT AS recency_days, count(*) AS orders,
    sum(total) AS exact FROM {SALES} WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

CUSTOMER_RFM = f"""
SELECT customer_id, recency_days, orders, exact::DOUBLE AS spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY exact) - 1) // count(*) OVER ())::INT AS m_score
FROM {BUYER_TOTALS}"""

COHORT_RETENTION = f"""
WITH tagged AS (
    SELECT *, date_trunc('month', min(day) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM {SALES} WHERE customer_id IS NOT NULL)
SELECT cohort, date_diff('month', cohort, day)::INT AS months_since,
    count(DISTINCT customer_id) AS buyers, cohort_size, buyers / cohort_size AS retention,
    sum(total)::DOUBLE AS revenue
FROM tagged
JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM tagged GROUP BY cohort)
    USING (cohort)
GROUP BY cohort, months_since, cohort_size"""

CUSTOMER_IDENTITIES = f"""
WITH RECURSIVE accounts AS {current_records_sql("customer_records")},
contacts AS (
    SELECT * FROM (
        SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM accounts
        UNION ALL
        SELECT id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM accounts)
    WHERE value <> '' QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20),
links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM contacts a JOIN contacts b USING (kind, value)),
reached AS (
    SELECT id, id AS other FROM accounts
    UNION
    SELECT id, b FROM reached JOIN links ON a = other)
SELECT id, min(other) AS identity_id, count(*) AS accounts FROM reached GROUP BY id"""

ABANDONED_ORDER_RECOVERY = f"""
WITH items AS (
    SELECT order_id, product_id, customer_id, status, created_at, sum(amount)::DOUBLE AS amount
    FROM {LINES} JOIN {current_records_sql("order_records")} ON id = order_id
    WHERE created_at IS NOT NULL AND qty > 0 AND product_id IS NOT NULL GROUP BY ALL)
SELECT a.order_id, a.product_id, a.customer_id, a.created_at AS abandoned_at, a.amount,
    s.order_id AS recovered_order_id, s.created_at AS recovered_at,
    CASE WHEN s.order_id IS NULL THEN a.amount ELSE 0 END AS lost_amount
FROM items a LEFT JOIN (FROM items WHERE status = 'Paid') s
    ON s.customer_id = a.customer_id AND s.product_id = a.product_id
    AND s.created_at > a.created_at AND s.created_at <= a.created_at + INTERVAL 720 HOURS
WHERE a.status = 'Abandoned'
QUALIFY 1 = row_number() OVER (
    PARTITION BY a.order_id, a.product_id ORDER BY s.created_at, s.order_id)"""
