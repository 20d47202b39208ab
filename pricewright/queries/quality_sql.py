"""Input data quality checks in DuckDB SQL."""

from pricewright.queries.features_sql import LATEST_SNAPSHOT
from pricewright.queries.shared_sql import correlation

DATASET_SUMMARY = """
SELECT 'sales_history' AS table_name, count(*) AS row_count,
    count(DISTINCT product_id) AS product_count, NULL::BIGINT AS category_count,
    min(sale_date) AS first_date, max(sale_date) AS last_date,
    min(price) AS min_price, max(price) AS max_price,
    min(units_sold) AS min_units, max(units_sold) AS max_units
FROM sales_history
UNION ALL
SELECT 'order_items', count(*), count(DISTINCT product_id), NULL, NULL, NULL,
    min(price), max(price), NULL, NULL
FROM order_items
UNION ALL
SELECT 'order_headers', count(*), NULL, NULL,
    min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, NULL, NULL, NULL, NULL
FROM order_headers
UNION ALL
SELECT 'products', count(*), count(DISTINCT product_id), count(DISTINCT product_category_name),
    NULL, NULL, NULL, NULL, NULL, NULL
FROM products
UNION ALL
SELECT 'competitor_intelligence', count(*), count(DISTINCT product_id), NULL,
    min(recorded_at)::DATE, max(recorded_at)::DATE,
    min(competitor_price), max(competitor_price), NULL, NULL
FROM competitor_intelligence
UNION ALL
SELECT 'inventory_cost', count(*), count(DISTINCT product_id), NULL, NULL, NULL,
    min(base_cost), max(base_cost), min(current_stock), max(current_stock)
FROM inventory_cost
"""

PRICE_DEMAND_CORRELATION = f"""
WITH paired AS (SELECT * FROM sales_history WHERE price IS NOT NULL AND units_sold IS NOT NULL),
per_product AS (
    SELECT product_id, count(*) AS pairs, {correlation("price", "units_sold")} AS correlation
    FROM paired GROUP BY product_id
)
SELECT product_id, coalesce(pairs, 0) AS pairs, correlation,
    avg(correlation) OVER () AS mean_correlation,
    (SELECT {correlation("price", "units_sold")} FROM paired) AS pooled_correlation
FROM (SELECT DISTINCT product_id FROM sales_history WHERE product_id IS NOT NULL)
LEFT JOIN per_product USING (product_id)
"""

DUPLICATE_AUDIT = """
WITH marked AS (
    SELECT *, sale_id > min(sale_id) OVER (
        PARTITION BY sale_date, product_id, units_sold, price, promotion_status) AS is_copy
    FROM sales_history
)
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id, sale_date)::INT AS group_rank,
    product_id, sale_date, count(*) AS row_count, count(*) FILTER (is_copy) AS duplicate_rows,
    (SELECT count(*) FROM marked WHERE is_copy) AS total_duplicate_rows
FROM marked
WHERE product_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY product_id, sale_date
QUALIFY group_rank <= 10
"""

PRICING_COVERAGE = f"""
WITH sold AS (SELECT product_id, max(sale_date) AS last_sale_date FROM sales_history GROUP BY 1)
SELECT product_id,
    CASE WHEN last_sale_date IS NULL THEN 'no_sales' WHEN sale_date IS NULL THEN 'no_features'
        WHEN price < 0.01::DOUBLE THEN 'bad_price' ELSE 'priced' END AS status,
    last_sale_date, sale_date AS snapshot_date, (last_sale_date - sale_date)::INT AS stale_days,
    product_id IN (SELECT product_id FROM products) AS in_catalog,
    (product_id IN (SELECT product_id FROM competitor_intelligence WHERE competitor_price NOTNULL))
        IS TRUE AS has_competitor,
    product_id IN (SELECT product_id FROM inventory_cost WHERE base_cost NOTNULL) AS has_cost
FROM (SELECT product_id FROM products UNION SELECT product_id FROM sales_history)
LEFT JOIN sold USING (product_id)
LEFT JOIN ({LATEST_SNAPSHOT}) USING (product_id)
WHERE product_id IS NOT NULL
"""

_UNKNOWN_PRODUCT = (
    "product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products)"
)
_DUPLICATE_DAY = """EXISTS (
    FROM sales_history AS other WHERE other.product_id = checked.product_id
        AND other.sale_date = checked.sale_date AND other.sale_id < checked.sale_id)"""
_RULES = (
    ("sales_history", "missing_key", "product_id IS NULL OR sale_date IS NULL"),
    ("sales_history", "bad_price", "price IS NULL OR price <= 0"),
    ("sales_history", "bad_units", "units_sold IS NULL OR units_sold < 0"),
    ("sales_history", "repeated_day", _DUPLICATE_DAY),
    ("sales_history", "unknown_product", _UNKNOWN_PRODUCT),
    (
        "competitor_intelligence",
        "missing_key",
        "product_id IS NULL OR recorded_at IS NULL",
    ),
    (
        "competitor_intelligence",
        "bad_price",
        "competitor_price IS NULL OR competitor_price <= 0",
    ),
    ("competitor_intelligence", "unknown_product", _UNKNOWN_PRODUCT),
    ("inventory_cost", "bad_stock", "current_stock IS NULL OR current_stock < 0"),
    ("inventory_cost", "bad_cost", "base_cost IS NULL OR base_cost <= 0"),
    ("inventory_cost", "unknown_product", _UNKNOWN_PRODUCT),
)

VALIDATE_CORE_TABLES = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, '{rule}' AS rule_name,
    (SELECT count(*) FROM {table}) AS checked_rows, count(*) AS failed_rows
FROM {table} AS checked WHERE {condition}""" for table, rule, condition in _RULES)

_ORDER_LINE_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5) + "$"

INGEST_ORDER_FILES = rf"""
WITH records AS (
    SELECT file_name, line_no,
        regexp_replace(regexp_replace(line_text, '^\x{{FEFF}}', ''), '\r$', '') AS record,
        [regexp_extract(record, '{_ORDER_LINE_PATTERN}', 1), regexp_extract(record, '{_ORDER_LINE_PATTERN}', 2),
            regexp_extract(record, '{_ORDER_LINE_PATTERN}', 3), regexp_extract(record, '{_ORDER_LINE_PATTERN}', 4)]
            AS raw,
        [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS fields
    FROM order_file_lines
)
SELECT file_name, line_no,
    CASE WHEN NOT regexp_matches(record, '{_ORDER_LINE_PATTERN}') THEN 'malformed'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{{1,18}}')
            OR NOT regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?') THEN 'bad_number'
        WHEN fields[1] IS NULL OR fields[2] IS NULL THEN 'missing_key' ELSE 'ok' END AS status,
    if(status = 'ok', fields[1], NULL) AS order_id,
    if(status = 'ok', fields[2], NULL)::BIGINT AS order_item_id,
    if(status = 'ok', fields[3], NULL) AS product_id,
    if(status = 'ok', fields[4], NULL)::DOUBLE AS price
FROM records
WHERE record NOT IN ('', 'order_id,order_item_id,product_id,price,note')
"""

VALIDATE_QUOTE_MESSAGES = r"""
WITH bodies AS (
    SELECT DISTINCT message_id, if(json_valid(body_text), body_text, NULL) AS body
    FROM quote_messages
)
SELECT message_id,
    CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(body, '$.product_id') IS DISTINCT FROM 'VARCHAR' THEN 'bad_product'
        WHEN NOT regexp_full_match(
                body ->> '$.current_price', '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            OR isinf(try_cast(body ->> '$.current_price' AS DOUBLE)) THEN 'bad_price'
        ELSE 'ok' END AS status,
    if(status = 'ok', body ->> '$.product_id', NULL) AS product_id,
    if(status = 'ok', body ->> '$.current_price', NULL)::DOUBLE AS current_price
FROM bodies
"""
