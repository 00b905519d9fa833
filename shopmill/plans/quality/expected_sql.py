"""DuckDB reference queries over the input tables, used to test the profiles and checks."""

from shopmill.plans.catalog.expected_sql import (
    CATEGORY_NAMES,
    current_records_sql,
    parse_number_sql,
    parse_timestamp_sql,
)
from shopmill.plans.sales.expected_sql import LINES

# Flattened schema of each raw snapshot, as "name type" pairs.
FLAT_COLUMNS = {
    "product_records": (
        "record_no bigint, id bigint, name string, brand string, type string, price string, "
        "created_at string, updated_at string, stock bigint, stock_notification boolean, "
        "categories array, description string"
    ),
    "customer_records": (
        "record_no bigint, id bigint, name string, email string, phone string, segment string, "
        "address.nation string, address.region.id int, address.region.name string"
    ),
    "order_records": (
        "record_no bigint, id bigint, customer_id bigint, status string, created_at timestamp_ntz, "
        "shipping decimal(14,2), total decimal(14,2), received_at timestamp_ntz"
    ),
}

SCHEMA_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {ordinal} AS ordinal,
        '{data_type}' AS data_type, count({name}) AS non_null,
        count(*) - count({name}) AS null_count, count(*) AS row_count FROM {table}"""
    for table, columns in FLAT_COLUMNS.items()
    for ordinal, (name, data_type) in enumerate(map(str.split, columns.split(", ")))
)

NULL_COUNTS = f"SELECT table_name, column_name, null_count FROM ({SCHEMA_PROFILE})"

PROFILE_PRODUCTS = f"""
SELECT * EXCLUDE (table_name) REPLACE (ordinal - 1 AS ordinal) FROM ({SCHEMA_PROFILE})
WHERE table_name = 'product_records' AND column_name <> 'record_no'"""

TIMESTAMP_NULL_AUDIT = f"""
SELECT column_name, count(*) AS null_count
FROM (SELECT unnest(['created_at', 'updated_at']) AS column_name,
          unnest([created_at, updated_at]) AS written FROM product_records)
WHERE {parse_timestamp_sql("written")} IS NULL GROUP BY column_name"""

DISTINCT_VALUES = """
SELECT row_number() OVER (ORDER BY min(record_no)) - 1 AS position, type,
    min(record_no) AS first_record_no
FROM product_records GROUP BY type"""

_NUMBERED = """(SELECT row_number() OVER (ORDER BY record_no) - 1 AS position, *,
    count(*) OVER () AS n FROM product_records)"""

HEAD_ROWS = (
    f"SELECT * EXCLUDE (categories, description, n) FROM {_NUMBERED} WHERE position < 5"
)

ROW_AT = f"""
SELECT position, record_no, id, name, {CATEGORY_NAMES} AS category_names FROM {_NUMBERED}
WHERE position IN (0, n // 2, n - 1, n)"""

FLATTEN_STRUCTS = """
SELECT * EXCLUDE (address), address.nation AS address_nation,
    address.region.id AS address_region_id, address.region.name AS address_region_name
FROM customer_records"""

STRIP_COLUMN_PREFIX = """
SELECT record_no, id, address.nation AS nation, address.region.id AS region_id,
    address.region.name AS region_name
FROM customer_records"""

CUSTOMER_SNAPSHOT = f"SELECT * FROM {current_records_sql(f'({FLATTEN_STRUCTS})')}"

VALIDATE_PRODUCTS = f"""
WITH checks AS (
    SELECT record_no, id, unnest([
        ('missing_id', id IS NULL, NULL::VARCHAR),
        ('superseded', id IS NOT NULL AND record_no < newest, NULL),
        ('missing_name', name IS NULL, NULL),
        ('missing_brand', brand IS NULL, NULL),
        ('bad_price', {parse_number_sql("price")} IS NULL, price),
        ('bad_created_at', {parse_timestamp_sql("created_at")} IS NULL, created_at),
        ('bad_updated_at', {parse_timestamp_sql("updated_at")} IS NULL, updated_at)]) AS outcome
    FROM (SELECT *, max(record_no) OVER (PARTITION BY id) AS newest FROM product_records))
SELECT record_no, outcome[1] AS fault, id, outcome[3] AS raw_value FROM checks WHERE outcome[2]"""

ORPHAN_REFERENCES = "\nUNION ALL\n".join(
    f"""SELECT '{relation}' AS relation, {foreign_key} AS missing_id, count(*) AS referrers
        FROM {child_table} r
        WHERE {foreign_key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent_table} t WHERE t.id = r.{foreign_key})
        GROUP BY {foreign_key}"""
    for relation, child_table, foreign_key, parent_table in [
        (
            "order_customer",
            current_records_sql("order_records"),
            "customer_id",
            "customer_records",
        ),
        ("line_order", LINES, "order_id", "order_records"),
        ("line_product", LINES, "product_id", "product_records"),
    ]
)

ORDER_TOTAL_MISMATCHES = f"""
SELECT order_id, lines, stated::DOUBLE AS total, due::DOUBLE AS expected,
    (stated - due)::DOUBLE AS difference
FROM (SELECT id AS order_id, count(line_id) AS lines, total AS stated,
          coalesce(sum(amount), 0) + coalesce(shipping, 0) AS due
      FROM {current_records_sql("order_records")} LEFT JOIN {LINES} l ON l.order_id = id
      GROUP BY id, total, shipping)
WHERE stated IS DISTINCT FROM due"""
