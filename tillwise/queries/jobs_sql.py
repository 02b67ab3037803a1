"""DuckDB SQL equivalents of end-to-end job outputs."""

from tillwise.queries.inputs_sql import WITH_CUSTOMERS
from tillwise.queries.jobs import CAMPAIGN_LABELS
from tillwise.queries.sales_sql import BOUGHT_TOGETHER

CAMPAIGN_LISTS = f"""{WITH_CUSTOMERS},
bought AS (SELECT DISTINCT customer_id, stock_code FROM clean),
offers AS (
    SELECT customer_id, partner_code AS offer_code, stock_code AS because_of, confidence
    FROM bought own JOIN ({BOUGHT_TOGETHER}) USING (stock_code)
    WHERE NOT EXISTS (
        FROM bought WHERE customer_id = own.customer_id AND stock_code = partner_code)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY confidence DESC, partner_code, stock_code) = 1)
SELECT customer_id, (MAP {CAMPAIGN_LABELS})[segment] AS label, monetary::DOUBLE AS monetary,
    offer_code, because_of, confidence
FROM customers LEFT JOIN offers USING (customer_id) WHERE segment IS NOT NULL"""
