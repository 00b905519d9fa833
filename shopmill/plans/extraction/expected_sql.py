"""DuckDB reference queries over ``api_pages``, used by the tests to verify the extraction jobs."""

from shopmill.plans.catalog.expected_sql import clean_products_sql, join_values_sql

RECORD_ID = """coalesce(record->>'$.product.id', record->>'$.customer.id',
    record->>'$.order.id')::BIGINT"""

RESPONSES = """(SELECT DISTINCT *, CASE WHEN status = 200 AND json_valid(body)
    THEN coalesce(json_array_length(body), 0)::BIGINT ELSE 0 END AS n FROM api_pages)"""


def explode_records_sql(pages: str) -> str:
    """Build SQL that explodes the JSON array bodies in ``pages`` into one row per element."""
    return f"""(SELECT * EXCLUDE (body, status), unnest(range(n))::INT AS pos,
        unnest(json_extract(body, '$[*]')) AS record FROM {pages} WHERE n > 0)"""


SCANS = rf"""
WITH RECURSIVE latest AS (
    SELECT * FROM {RESPONSES}
    QUALIFY attempt = max(attempt) OVER (PARTITION BY shop_id, run_no, endpoint, page)),
accepted AS (
    SELECT *, (sum(n) OVER w - n)::BIGINT AS records_before FROM latest WHERE n > 0 AND page >= 1
    WINDOW w AS (PARTITION BY shop_id, run_no, endpoint ORDER BY page)
    QUALIFY page = row_number() OVER w),
lengths AS (
    SELECT shop_id, run_no, endpoint, count(page) AS pages, coalesce(sum(n), 0)::BIGINT AS records,
        count(page) + 1 AS page
    FROM (SELECT DISTINCT shop_id, run_no, endpoint FROM api_pages)
    LEFT JOIN accepted USING (shop_id, run_no, endpoint) GROUP BY shop_id, run_no, endpoint),
scans AS (
    SELECT shop_id, run_no, endpoint, pages, records,
        CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
             WHEN regexp_full_match(body, '\s*(\[\s*\]|\{{\s*\}}|null|""|0|false)\s*') THEN 'empty'
             ELSE 'bad_body' END AS stop_reason,
        nullif(status, 200) AS stop_status
    FROM lengths LEFT JOIN latest USING (shop_id, run_no, endpoint, page)),
elements AS (SELECT *, {RECORD_ID} AS id FROM {explode_records_sql("accepted")}),
stored_scans AS (
    SELECT shop_id, endpoint, max(run_no) AS run_no FROM scans
    WHERE stop_reason IN ('empty', 'http_error') GROUP BY ALL),
stored AS (SELECT * FROM elements JOIN stored_scans USING (shop_id, endpoint, run_no))"""

_LEAVES = """
nodes AS (
    SELECT shop_id, run_no, endpoint, NULL::VARCHAR AS path, record AS value FROM elements
    UNION ALL
    SELECT shop_id, run_no, endpoint, concat_ws('.', path, key), value->('$."' || key || '"')
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nodes WHERE json_type(value) = 'OBJECT')),
leaves AS (
    SELECT shop_id, run_no, endpoint, path,
        CASE coalesce(json_type(value), 'NULL') WHEN 'NULL' THEN 'null' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind
    FROM nodes WHERE path IS NOT NULL AND json_type(value) IS DISTINCT FROM 'OBJECT')"""

_PRODUCT_FIELDS = """(record->>'$.product.id')::BIGINT AS id, record->>'$.product.name' AS name,
    record->>'$.product.brand' AS brand, record->>'$.product.type' AS type,
    record->>'$.product.price' AS price, record->>'$.product.created_at' AS created_at,
    record->>'$.product.updated_at' AS updated_at, (record->>'$.product.stock')::BIGINT AS stock,
    (record->>'$.product.stock_notification')::BOOLEAN AS stock_notification"""


def _json_array_sql(path: str) -> str:
    return f"""CASE WHEN json_type(record, '{path}') = 'ARRAY'
        THEN json_extract(record, '{path}[*]') END"""


def _json_array_field_sql(path: str, key: str) -> str:
    return f"list_transform({_json_array_sql(path)}, lambda e: json_extract_string(e, '{key}'))"


INGEST_SUMMARY = f"""{SCANS}
SELECT shop_id, run_no, endpoint, upper(endpoint[1]) || endpoint[2:] AS label, pages, records,
    stop_reason, stop_status
FROM scans"""

PAGE_CUTOFF = f"""{SCANS}
SELECT shop_id, run_no, endpoint, page, n::INT AS records, records_before,
    strlen(body) AS body_bytes
FROM accepted"""

# Omit the record's JSON text, since its whitespace and key order are not guaranteed.
NUMBERED_RECORD_IDS = f"""{SCANS}
SELECT shop_id, run_no, endpoint, page, pos,
    row_number() OVER (PARTITION BY shop_id, run_no, endpoint ORDER BY page, pos) - 1 AS row_index,
    id AS record_id
FROM elements"""

STORED_PAGES = f"""{SCANS}
SELECT shop_id, run_no, endpoint, page, count(*) AS records,
    max(id) FILTER (pos = 0) AS first_id, max(id) FILTER (pos = n - 1) AS last_id
FROM elements GROUP BY ALL"""

EXTRACT_PRODUCTS = f"""{SCANS}
SELECT shop_id, run_no, page, pos, {_PRODUCT_FIELDS},
    len({_json_array_sql("$.product.categories")})::INT AS category_count
FROM stored WHERE endpoint = 'products'"""

EXTRACT_CUSTOMERS = f"""{SCANS}
SELECT shop_id, run_no, page, pos, id, record->>'$.customer.name' AS name,
    record->>'$.customer.email' AS email, record->>'$.customer.phone' AS phone,
    record->>'$.customer.segment' AS segment, record->>'$.customer.address.nation' AS nation,
    (record->>'$.customer.address.region.id')::BIGINT AS region_id,
    record->>'$.customer.address.region.name' AS region_name
FROM stored WHERE endpoint = 'customers'"""

EXTRACT_ORDERS = f"""{SCANS}
SELECT shop_id, run_no, page, pos, id, record->>'$.order.status' AS status,
    record->>'$.order.created_at' AS created_at, (record->>'$.order.total')::DOUBLE AS total,
    (record->>'$.order.customer.id')::BIGINT AS customer_id,
    len({_json_array_sql("$.order.products")})::INT AS line_count,
    {join_values_sql(_json_array_field_sql("$.order.products", "id"), ",")} AS product_ids
FROM stored WHERE endpoint = 'orders'"""

EXTRACT_ALL = f"""{SCANS}, {_LEAVES}
SELECT shop_id, endpoint, run_no, coalesce(pages, 0) AS pages, coalesce(records, 0) AS records,
    coalesce(filled, 0)::INT AS filled_columns
FROM (SELECT DISTINCT shop_id, unnest(['products', 'customers', 'orders']) AS endpoint
      FROM api_pages)
LEFT JOIN stored_scans USING (shop_id, endpoint)
LEFT JOIN scans USING (shop_id, endpoint, run_no)
LEFT JOIN (SELECT shop_id, endpoint, run_no, count(DISTINCT path) AS filled
           FROM leaves WHERE kind <> 'null' GROUP BY ALL) USING (shop_id, endpoint, run_no)"""

SNAPSHOT_COLUMNS = f"""{SCANS}, {_LEAVES}
SELECT endpoint, path AS column_name, count(*) AS non_null, row_count
FROM leaves JOIN stored_scans USING (shop_id, endpoint, run_no)
JOIN (SELECT endpoint, count(*) AS row_count FROM stored GROUP BY endpoint) USING (endpoint)
WHERE kind <> 'null' GROUP BY ALL"""

EXTRACT_KEEP_LAST_GOOD = f"""{SCANS}
SELECT shop_id, endpoint, max(run_no) AS last_run_no,
    arg_max(stop_reason, run_no) AS last_stop_reason,
    max(run_no) FILTER (stop_reason = 'empty') AS published_run_no,
    coalesce(arg_max(s.records, run_no) FILTER (stop_reason = 'empty'), 0) AS records,
    coalesce(sum(s.records) FILTER (stop_reason <> 'empty'), 0)::BIGINT AS held_records
FROM scans s GROUP BY shop_id, endpoint"""

CATALOG_FROM_PAGES = f"""{SCANS},
raw AS (
    SELECT shop_id, page, pos, {_PRODUCT_FIELDS},
        {join_values_sql(_json_array_field_sql("$.product.categories", "name"), "|")} AS category_names
    FROM stored WHERE endpoint = 'products')
SELECT * EXCLUDE (type) FROM {clean_products_sql("raw")}"""

ORDER_LINES_FROM_PAGES = f"""{SCANS},
last_records AS (
    SELECT * FROM stored WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, endpoint, id ORDER BY page DESC, pos DESC) = 1),
lines AS (
    SELECT shop_id, id AS order_id, record->>'$.order.status' AS status,
        (record->>'$.order.customer.id')::BIGINT AS customer_id,
        unnest(entries) AS entry, generate_subscripts(entries, 1)::INT - 1 AS line_no
    FROM (SELECT *, {_json_array_sql("$.order.products")} AS entries FROM last_records)
    WHERE endpoint = 'orders')
SELECT shop_id, order_id, line_no, status, customer_id, segment, product_id, product_name,
    (entry->>'qty')::BIGINT AS qty, (entry->>'price')::DOUBLE AS price
FROM (SELECT *, (entry->>'id')::BIGINT AS product_id FROM lines)
LEFT JOIN (SELECT shop_id, id AS customer_id, record->>'$.customer.segment' AS segment
           FROM last_records WHERE endpoint = 'customers') USING (shop_id, customer_id)
LEFT JOIN (SELECT shop_id, id AS product_id,
               coalesce(record->>'$.product.name', 'No especificado') AS product_name
           FROM last_records WHERE endpoint = 'products') USING (shop_id, product_id)"""

INFER_RECORD_SCHEMA = f"""{SCANS}, {_LEAVES}
SELECT endpoint, path, kind, count(*) AS records FROM leaves GROUP BY ALL"""

SCHEMA_DRIFT = f"""{SCANS}, {_LEAVES},
kinds AS (
    SELECT shop_id, endpoint, run_no AS run, path,
        string_agg(DISTINCT kind, ',' ORDER BY kind) AS kinds
    FROM leaves WHERE kind <> 'null' GROUP BY ALL),
compared AS (
    SELECT shop_id, endpoint, run_no,
        lag(run_no) OVER (PARTITION BY shop_id, endpoint ORDER BY run_no) AS previous_run_no
    FROM scans WHERE stop_reason = 'empty' AND records > 0 QUALIFY previous_run_no IS NOT NULL),
sides AS (
    SELECT shop_id, endpoint, run_no, path, previous_run_no,
        max(kinds) FILTER (run = previous_run_no) AS kinds_before,
        max(kinds) FILTER (run = run_no) AS kinds_after
    FROM compared JOIN kinds USING (shop_id, endpoint) GROUP BY ALL)
SELECT shop_id, endpoint, run_no, path, previous_run_no,
    CASE WHEN kinds_before IS NULL THEN 'added' WHEN kinds_after IS NULL THEN 'removed'
         ELSE 'retyped' END AS change,
    kinds_before, kinds_after
FROM sides WHERE kinds_before IS DISTINCT FROM kinds_after"""

SNAPSHOT_DIFF = f"""{SCANS},
last_two AS (
    SELECT shop_id, endpoint, run_no,
        row_number() OVER (PARTITION BY shop_id ORDER BY run_no DESC) AS recency
    FROM scans WHERE endpoint = 'products' AND stop_reason = 'empty'
    QUALIFY count(*) OVER (PARTITION BY shop_id) >= 2),
raw AS (
    SELECT shop_id, recency, {_PRODUCT_FIELDS}
    FROM elements e JOIN last_two USING (shop_id, endpoint, run_no) WHERE e.id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shop_id, run_no, e.id ORDER BY page DESC, pos DESC) = 1),
products AS {clean_products_sql("raw")}
SELECT shop_id, id,
    CASE WHEN o.recency IS NULL THEN 'added' WHEN n.recency IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN concat_ws(',',
        if(o.name <> n.name, 'name', NULL), if(o.brand <> n.brand, 'brand', NULL),
        if(o.price <> n.price, 'price', NULL), if(o.stock IS DISTINCT FROM n.stock, 'stock', NULL),
        if(o.stock_notification IS DISTINCT FROM n.stock_notification, 'stock_notification', NULL))
        END AS changed_fields,
    o.price AS old_price, n.price AS new_price, o.stock AS old_stock, n.stock AS new_stock
FROM (SELECT * FROM products WHERE recency = 2) o
FULL JOIN (SELECT * FROM products WHERE recency = 1) n USING (shop_id, id)
WHERE changed_fields IS DISTINCT FROM ''"""

PAGINATION_DUPLICATES = f"""{SCANS},
repeated AS (
    SELECT * FROM elements WHERE id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY shop_id, run_no, endpoint, id) > 1),
contents AS (
    SELECT shop_id, run_no, endpoint, r.id, page, pos,
        list((t.fullkey, t.type, t.atom) ORDER BY t.fullkey) AS content
    FROM repeated r, json_tree(record) t GROUP BY ALL)
SELECT shop_id, run_no, endpoint, id, count(*) AS copies, min(page) AS first_page,
    max(page) AS last_page, count(DISTINCT content) > 1 AS differs
FROM contents GROUP BY ALL"""

SNAPSHOT_OVERWRITE_LOSSES = f"""{SCANS},
id_sets AS (
    SELECT shop_id, endpoint, run_no, stop_reason, list_distinct(list(id)) AS ids
    FROM scans LEFT JOIN elements USING (shop_id, endpoint, run_no)
    WHERE stop_reason IN ('empty', 'http_error') GROUP BY ALL),
compared AS (
    SELECT *, lag(run_no) OVER w AS previous_run_no, lag(ids) OVER w AS earlier FROM id_sets
    WINDOW w AS (PARTITION BY shop_id, endpoint ORDER BY run_no))
SELECT shop_id, endpoint, run_no, previous_run_no, stop_reason,
    len(earlier) AS ids_before, len(ids) AS ids_after,
    len(earlier) - len(list_intersect(earlier, ids)) AS lost,
    len(ids) - len(list_intersect(earlier, ids)) AS gained
FROM compared WHERE previous_run_no IS NOT NULL"""

API_ERROR_RATES = """
SELECT fetched_at::DATE AS day, endpoint, count(*) AS requests, count(DISTINCT shop_id) AS shops,
    count(*) FILTER (attempt > 1) AS retries, count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed, failed / requests AS failure_rate
FROM (SELECT DISTINCT * FROM api_pages) GROUP BY 1, 2"""

RELOAD_RAW_SNAPSHOTS = f"""{SCANS}, {_LEAVES},
in_force AS (
    SELECT after_run_no, endpoint, shop_id, max(run_no) AS run_no
    FROM scans JOIN (SELECT DISTINCT run_no AS after_run_no FROM api_pages)
        ON run_no <= after_run_no
    WHERE stop_reason IN ('empty', 'http_error') AND endpoint IN ('products', 'customers', 'orders')
    GROUP BY ALL),
counts AS (
    SELECT endpoint, shop_id, run_no, count(*) AS records, count(DISTINCT id) AS ids
    FROM elements GROUP BY ALL),
filled AS (
    SELECT endpoint, shop_id, run_no, count(DISTINCT path) AS paths
    FROM leaves WHERE kind <> 'null' GROUP BY ALL)
SELECT after_run_no, endpoint, shop_id, run_no AS stored_run_no, records, ids,
    coalesce(paths, 0)::INT AS filled_columns
FROM in_force JOIN counts USING (endpoint, shop_id, run_no)
LEFT JOIN filled USING (endpoint, shop_id, run_no)"""

PRUNE_RESPONSE_LOG = f"""{SCANS},
complete AS (
    SELECT shop_id, endpoint, max(run_no) AS complete_run_no
    FROM scans WHERE stop_reason = 'empty' GROUP BY ALL),
logged AS (
    SELECT shop_id, run_no, endpoint, page, attempt, count(*) AS n, max(strlen(body)) AS bytes,
        max(attempt) OVER (PARTITION BY shop_id, run_no, endpoint, page) AS last_attempt
    FROM api_pages GROUP BY shop_id, run_no, endpoint, page, attempt)
SELECT shop_id, run_no, endpoint, page, attempt,
    CASE WHEN run_no < complete_run_no THEN 'expired' WHEN attempt < last_attempt THEN 'superseded'
        ELSE 'kept' END AS fate,
    n AS copies, (fate = 'kept')::BIGINT AS copies_left,
    (n - copies_left) * coalesce(bytes, 0) AS freed_bytes
FROM logged LEFT JOIN complete USING (shop_id, endpoint)"""
