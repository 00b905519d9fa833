"""DuckDB reference queries over the input tables, used by tests to verify the catalogue jobs."""


def parse_number_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a price, yielding null if it is unparseable."""
    pattern = r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf(inity)?))"
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '{pattern}') "
        f"THEN try_cast(trim({expr}, ' ') AS DOUBLE) END"
    )


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a UTC timestamp, yielding null if it is unparseable."""
    pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?( UTC|Z|[+-]\d\d:\d\d)?)?"
    expr = f"trim({expr}, ' ')"
    offset = rf"replace(regexp_extract({expr}, '[+-]\d\d:\d\d$'), '+', '')"
    return rf"""CASE WHEN regexp_full_match({expr}, '{pattern}') THEN
        try_cast(regexp_replace({expr}, '( UTC|Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - (coalesce(nullif({offset}, ''), '00:00') || ':00')::INTERVAL END"""


def clean_products_sql(relation: str) -> str:
    """Return a subquery that cleans the product records in ``relation``."""
    return f"""(SELECT * REPLACE (
        coalesce(name, 'No especificado') AS name, coalesce(brand, 'No especificado') AS brand,
        coalesce({parse_number_sql("price")}, 0) AS price,
        {parse_timestamp_sql("created_at")} AS created_at, {parse_timestamp_sql("updated_at")} AS updated_at)
        FROM {relation})"""


def current_records_sql(table: str) -> str:
    """Return a subquery that selects the latest record for each id in ``table``."""
    return f"""(SELECT * FROM {table} WHERE id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_no DESC) = 1)"""


def join_values_sql(values: str, separator: str) -> str:
    """Return SQL that concatenates a list's elements, treating nulls as empty strings."""
    strings = f"list_transform({values}, lambda v: coalesce(v::VARCHAR, ''))"
    return f"CASE WHEN len({values}) = 0 THEN '' ELSE array_to_string({strings}, '{separator}') END"


PRODUCTS = clean_products_sql(current_records_sql("product_records"))
IS_VALID_PRICE = "(price > 0 AND isfinite(price))"
CATEGORY_NAMES = join_values_sql("list_transform(categories, lambda c: c.name)", "|")

PRICED_PRODUCTS = f"""(SELECT id, coalesce(type, 'No especificado') AS type, price
    FROM {PRODUCTS} WHERE {IS_VALID_PRICE})"""

_CATALOG_COLUMNS = """record_no, id, name, brand, price, created_at, updated_at, stock,
    stock_notification, len(categories)::INT AS category_count"""

CLEAN_PRODUCTS = (
    f"SELECT {_CATALOG_COLUMNS} FROM {clean_products_sql('product_records')}"
)

SELECT_REQUIRED = f"SELECT {_CATALOG_COLUMNS} FROM product_records"

SELECT_AVAILABLE = """
SELECT * EXCLUDE (categories, received_at), len(categories)::INT AS category_count
FROM product_updates"""

COERCE_TIMESTAMPS = f"""
SELECT record_no, p.created_at AS raw_created_at, p.updated_at AS raw_updated_at,
    {parse_timestamp_sql("p.created_at")} AS created_at, {parse_timestamp_sql("p.updated_at")} AS updated_at
FROM product_records p"""

COERCE_NUMERIC = f"""
SELECT record_no, p.price AS raw_price, coalesce({parse_number_sql("p.price")}, 0) AS price
FROM product_records p"""

FILL_TEXT = """
SELECT record_no, p.name AS raw_name, p.brand AS raw_brand,
    coalesce(p.name, 'No especificado') AS name, coalesce(p.brand, 'No especificado') AS brand
FROM product_records p"""

PLUCK_FIELD = f"""
SELECT record_no, id, len(categories)::INT AS name_count, {CATEGORY_NAMES} AS category_names
FROM product_records"""

SPREAD_ARRAY = f"""
SELECT record_no, id, width,
    coalesce(len(list_filter(categories, lambda c: c IS NOT NULL)), 0)::INT AS filled,
    {join_values_sql("list_transform(range(width), lambda i: categories[i + 1].id)", "|")} AS cell_ids
FROM (SELECT *, coalesce(max(len(categories)) OVER (), 0)::INT AS width FROM product_records)"""

PRODUCT_VALUES = "name, brand, price, created_at, updated_at, stock, stock_notification"

UPSERT_PRODUCTS = f"""
WITH versions AS (
    SELECT id, NULL::BIGINT AS update_no, {PRODUCT_VALUES} FROM {PRODUCTS}
    UNION ALL
    SELECT id, update_no, {PRODUCT_VALUES} FROM {clean_products_sql("product_updates")} WHERE id IS NOT NULL)
SELECT id,
    CASE WHEN update_no IS NULL THEN 'kept'
         WHEN id IN (SELECT id FROM product_records) THEN 'updated' ELSE 'inserted' END AS action,
    update_no, {PRODUCT_VALUES}
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY updated_at DESC NULLS LAST, update_no DESC NULLS LAST) = 1"""

PRICE_HISTORY = f"""
WITH delivered AS (
    SELECT id, updated_at, price, 0 AS source, record_no AS n FROM {clean_products_sql("product_records")}
    UNION ALL
    SELECT id, updated_at, price, 1, update_no FROM {clean_products_sql("product_updates")}),
versions AS (
    SELECT * FROM delivered WHERE id IS NOT NULL AND updated_at IS NOT NULL AND {IS_VALID_PRICE}
    QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY source DESC, n DESC) = 1),
changes AS (
    SELECT * FROM versions
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY id ORDER BY updated_at))
SELECT id, (row_number() OVER w)::INT AS version_no, price, updated_at AS valid_from,
    lead(updated_at) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY id ORDER BY updated_at)"""

PRICE_OUTLIERS = f"""
SELECT *, price / median_price AS ratio
FROM (SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY type) AS median_price
      FROM {PRICED_PRODUCTS})
WHERE round(ratio, 6) > 10 OR round(ratio, 6) < 0.1"""

CATEGORY_SUMMARY = f"""
WITH named AS (
    SELECT *, list_distinct(list_transform(categories, lambda c: c.name)) AS names FROM {PRODUCTS}),
listed AS (
    SELECT unnest(CASE WHEN len(names) > 0 THEN names ELSE ['No especificado'] END) AS category,
        stock, CASE WHEN {IS_VALID_PRICE} THEN price END AS real_price
    FROM named)
SELECT category, count(*) AS products, count(*) FILTER (stock > 0) AS in_stock,
    min(real_price) AS min_price, avg(real_price) AS mean_price, max(real_price) AS max_price
FROM listed GROUP BY category"""

STOCK_VALUE_CUBE = f"""
SELECT ['brand_type', 'brand', 'type', 'total'][grouping(b, t) + 1] AS level,
    coalesce(b, '*') AS brand, coalesce(t, '*') AS type, count(*) AS products,
    coalesce(sum(stock) FILTER (stock > 0), 0)::BIGINT AS units,
    coalesce(sum(stock * price) FILTER (stock > 0 AND {IS_VALID_PRICE}), 0) AS stock_value
FROM (SELECT brand AS b, coalesce(type, 'No especificado') AS t, stock, price FROM {PRODUCTS})
GROUP BY CUBE (b, t)"""

BRAND_SPELLINGS = f"""
SELECT *,
    first_value(brand) OVER (PARTITION BY brand_key ORDER BY products DESC, brand) AS preferred
FROM (SELECT brand, lower(trim(brand, ' ')) AS brand_key, count(*) AS products
      FROM {current_records_sql("product_records")} GROUP BY brand)
WHERE brand_key <> ''"""

_CATEGORY_WALKS = """
WITH RECURSIVE mentions AS (
    SELECT record_no, unnest(categories) AS c, generate_subscripts(categories, 1) AS pos
    FROM product_records),
tree AS (
    SELECT c.id AS category_id, c.parent_id AS parent_id FROM mentions WHERE c.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY record_no DESC, pos DESC) = 1),
walks AS (
    SELECT category_id, category_id AS top, parent_id AS above, [category_id] AS path FROM tree
    UNION ALL
    SELECT w.category_id, t.category_id, t.parent_id, list_prepend(t.category_id, w.path)
    FROM walks w JOIN tree t ON t.category_id = w.above
    WHERE NOT list_contains(w.path, t.category_id))"""

CATEGORY_PATHS = f"""{_CATEGORY_WALKS}
SELECT category_id, parent_id, top AS root_id, (len(path) - 1)::INT AS depth,
    array_to_string(path, '/') AS path
FROM tree LEFT JOIN (
    SELECT * FROM walks w WHERE NOT EXISTS (SELECT 1 FROM tree t WHERE t.category_id = w.above)
) USING (category_id)"""

CATEGORY_TREE_STOCK = f"""{_CATEGORY_WALKS},
reached AS (
    SELECT w.top AS category_id, p.id, p.stock, bool_or(w.top = w.category_id) AS is_direct
    FROM (SELECT id, stock, unnest(categories) AS c FROM {current_records_sql("product_records")}) p
    JOIN walks w ON w.category_id = p.c.id GROUP BY ALL)
SELECT category_id, count(*) FILTER (is_direct) AS direct_products, count(id) AS products,
    coalesce(sum(stock) FILTER (stock > 0), 0)::BIGINT AS units
FROM tree LEFT JOIN reached USING (category_id) GROUP BY category_id"""
