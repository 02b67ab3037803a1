"""DuckDB SQL equivalents of the cleaning and data quality queries."""

from tillwise.queries.inputs_sql import (
    AMOUNT,
    BUYERS,
    CALENDAR_COLUMNS,
    NORMALIZED_IDS,
    REVENUE,
    WITH_CLEAN,
    normalized_subquery,
    percent,
)

CLEAN_INVOICE_LINES = f"""{WITH_CLEAN}
SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM clean"""

REJECTED_LINES = f"""{WITH_CLEAN}
SELECT * REPLACE (if(isnan(unit_price), NULL, unit_price) AS unit_price)
FROM tagged WHERE rule IS NOT NULL"""

COLUMN_PROFILE = """
SELECT *, row_count - non_null_count AS null_count FROM (
    SELECT
        unnest(['invoice_no', 'stock_code', 'description', 'quantity',
                'invoice_date', 'unit_price', 'customer_id', 'country']) AS column_name,
        unnest(range(1, 9))::INT AS position,
        unnest(['string', 'string', 'string', 'bigint',
                'timestamp_ntz', 'double', 'string', 'string']) AS data_type,
        count(*) AS row_count,
        unnest([count(invoice_no), count(stock_code), count(description), count(quantity),
                count(invoice_date), count(*) FILTER (NOT isnan(unit_price)), count(customer_id),
                count(country)]) AS non_null_count
    FROM invoice_lines)"""

CLEANING_AUDIT = f"""{WITH_CLEAN}
SELECT step, rules.rule, count(tagged.rule) AS removed
FROM (VALUES (1, 'missing_customer'), (2, 'cancelled'), (3, 'non_positive_quantity'),
             (4, 'non_positive_price'), (5, 'price_outlier')) rules(step, rule)
LEFT JOIN tagged ON tagged.rule = rules.rule
GROUP BY ALL"""

CLEANING_SUMMARY = f"""{WITH_CLEAN}
SELECT original_count, clean_count, original_count - clean_count AS removed_count,
    printf('%.1f%%', {percent("removed_count", "original_count")}) AS removal_rate,
    unique_customers, unique_products, total_revenue, date_range
FROM (
    SELECT (SELECT count(*) FROM invoice_lines) AS original_count, count(*) AS clean_count,
        count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT stock_code) AS unique_products,
        coalesce(sum(total_amount), 0)::DOUBLE AS total_revenue,
        min(invoice_date)::DATE || ' ~ ' || max(invoice_date)::DATE AS date_range
    FROM clean)"""

PRICE_TRIM_BOUNDS = f"""{WITH_CLEAN}
SELECT (SELECT count(*) FROM valid) AS valid_lines, lower_bound, upper_bound,
    (SELECT count(*) FROM valid WHERE unit_price < lower_bound) AS lines_below,
    (SELECT count(*) FROM valid WHERE unit_price > upper_bound) AS lines_above
FROM bounds"""

CLEANING_AUDIT_BY_MONTH = f"""{WITH_CLEAN}
SELECT year_month, outcome, count(*) AS line_count,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month) AS share,
    coalesce(sum({AMOUNT}), 0)::DOUBLE AS amount
FROM (SELECT *, {CALENDAR_COLUMNS}, coalesce(rule, 'kept') AS outcome FROM tagged)
GROUP BY year_month, outcome"""

DUPLICATE_LINE_IMPACT = f"""{WITH_CLEAN}
SELECT year_month, count(*) AS line_count, {REVENUE},
    count(*) FILTER (is_extra) AS extra_lines,
    coalesce(sum(total_amount) FILTER (is_extra), 0)::DOUBLE AS extra_revenue,
    count(DISTINCT customer_id) FILTER (is_extra) AS customers_affected
FROM (SELECT *, row_number() OVER (PARTITION BY clean) > 1 AS is_extra FROM clean)
GROUP BY year_month"""

INCONSISTENT_INVOICES = f"""{WITH_CLEAN}
SELECT invoice_no, {BUYERS}, count(DISTINCT country) AS countries,
    count(DISTINCT invoice_date::DATE) AS days, count(*) AS line_count, {REVENUE}
FROM clean GROUP BY invoice_no HAVING customers > 1 OR countries > 1 OR days > 1"""

MATCHED_REFUNDS = f"""{WITH_CLEAN},
movements AS (
    SELECT *, quantity AS sold, 0 AS returned FROM clean
    UNION ALL BY NAME
    SELECT *, 0 AS sold, abs(quantity) AS returned, abs(total_amount) AS refunded
    FROM {normalized_subquery("invoice_lines")} JOIN bounds ON unit_price BETWEEN lower_bound AND upper_bound
    WHERE invoice_no LIKE 'C%' AND quantity <> 0),
days AS (
    SELECT customer_id, stock_code, day, sum(sold) AS sold, sum(returned) AS returned,
        sum(refunded) AS refunded,
        row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY day) AS n
    FROM (SELECT *, invoice_date::DATE AS day FROM movements)
    WHERE customer_id IS NOT NULL AND stock_code IS NOT NULL AND day IS NOT NULL
    GROUP BY customer_id, stock_code, day
    QUALIFY max(sum(returned)) OVER (PARTITION BY customer_id, stock_code) > 0)
SELECT customer_id, stock_code, day AS refund_date, returned::BIGINT AS returned_units,
    refunded::DOUBLE AS refunded, last_sale_date, (day - last_sale_date)::INT AS days_since_sale,
    greatest(-held, 0)::BIGINT AS unmatched_units
FROM (
    WITH RECURSIVE ledger AS (
        SELECT *, sold - returned AS held, if(sold > 0, day, NULL) AS last_sale_date
        FROM days WHERE n = 1
        UNION ALL
        SELECT days.*, greatest(held, 0) + days.sold - days.returned,
            if(days.sold > 0, days.day, last_sale_date)
        FROM ledger JOIN days ON days.customer_id = ledger.customer_id
            AND days.stock_code = ledger.stock_code AND days.n = ledger.n + 1)
    SELECT * FROM ledger)
WHERE returned > 0"""

DROP_MISSING_CUSTOMERS = "SELECT * FROM invoice_lines WHERE customer_id IS NOT NULL"

DROP_CANCELLATIONS = (
    "SELECT * FROM invoice_lines WHERE coalesce(invoice_no, '') NOT LIKE 'C%'"
)

KEEP_POSITIVE_QUANTITY = "SELECT * FROM invoice_lines WHERE quantity > 0"

KEEP_POSITIVE_PRICE = (
    "SELECT * FROM invoice_lines WHERE unit_price > 0 AND NOT isnan(unit_price)"
)

TRIM_PRICE_OUTLIERS = (
    f"{WITH_CLEAN} SELECT * EXCLUDE (rule) FROM tagged WHERE rule IS NULL"
)

NORMALIZE_IDS = f"SELECT * REPLACE ({NORMALIZED_IDS}) FROM invoice_lines"

LINE_AMOUNT = f"SELECT *, ({AMOUNT})::DOUBLE AS total_amount FROM invoice_lines"

CALENDAR_FEATURES = f"SELECT *, {CALENDAR_COLUMNS} FROM invoice_lines"
