"""DuckDB batch queries that define the expected results of the streaming jobs and merges."""

from tillwise.queries.inputs_sql import (
    BUYERS,
    ORDERS,
    REVENUE,
    SEGMENT_COLUMNS,
    WITH_CUSTOMERS,
    metrics_subquery,
    normalized_subquery,
    scored_subquery,
    tagged_subquery,
)
from tillwise.queries.sales_sql import REVENUE_PER_CUSTOMER

_WITH_FEED = f"""{WITH_CUSTOMERS},
deliveries AS {tagged_subquery("invoice_feed")},
feed AS {normalized_subquery("(SELECT DISTINCT * EXCLUDE (rule) FROM deliveries WHERE rule IS NULL)")},
combined AS (SELECT * FROM clean UNION ALL BY NAME SELECT * FROM feed)"""

CLEAN_FEED = (
    f"{_WITH_FEED} SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM feed"
)

FEED_AUDIT = f"""{_WITH_FEED}
SELECT sent_at::DATE AS sent_date, coalesce(rule, 'kept') AS outcome, count(*) AS deliveries,
    count(DISTINCT line_id) AS messages
FROM deliveries GROUP BY ALL"""

DAILY_SALES = f"""{_WITH_FEED}
SELECT invoice_date::DATE AS sale_date, {REVENUE}, {ORDERS}, {BUYERS},
    count(*) FILTER (is_late) AS late_lines,
    coalesce(sum(total_amount) FILTER (is_late), 0)::DOUBLE AS late_revenue
FROM (SELECT *, sent_at > invoice_date + INTERVAL 24 HOUR AS is_late FROM feed)
WHERE invoice_date IS NOT NULL GROUP BY ALL"""

WEEKLY_SEGMENT_SALES = f"""{_WITH_FEED}
SELECT date_trunc('week', invoice_date)::DATE AS week_start,
    coalesce(segment, if(frequency IS NULL, 'Absent', 'Unscored')) AS segment,
    count(*) AS line_count, {REVENUE}, {BUYERS}
FROM feed LEFT JOIN customers USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY 1, 2"""

CURRENT_CUSTOMERS = f"""{_WITH_FEED}
SELECT customer_id, last_purchase, frequency, monetary::DOUBLE AS monetary
FROM {metrics_subquery("combined")}"""

MERGED_MONTHLY_SALES = f"""{_WITH_FEED}
SELECT year_month, {REVENUE}, {ORDERS}, {BUYERS}, {REVENUE_PER_CUSTOMER},
    CASE count(line_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated' END
        AS action
FROM combined WHERE year_month IS NOT NULL GROUP BY year_month"""

MERGED_CUSTOMER_SEGMENTS = f"""{_WITH_FEED}
SELECT {SEGMENT_COLUMNS}, previous_segment,
    CASE WHEN earlier.customer_id IS NULL THEN 'inserted'
         WHEN segment IS DISTINCT FROM previous_segment THEN 'moved' ELSE 'stayed' END AS movement
FROM {scored_subquery(metrics_subquery("combined"))}
LEFT JOIN (SELECT customer_id, segment AS previous_segment FROM customers) AS earlier
    USING (customer_id)"""
