"""Customer segmentation queries in DuckDB SQL."""

from tillwise.queries.inputs_sql import (
    BUYERS,
    ORDERS,
    REVENUE,
    SEGMENT_COLUMNS,
    UNITS,
    WITH_CLEAN,
    WITH_CUSTOMERS,
    mean,
    metrics_subquery,
    normalized_subquery,
    percent,
    quintile,
    ratio,
    rounded,
    scored_subquery,
    segment,
)

_GROUP_BY_SEGMENT = "FROM customers WHERE segment IS NOT NULL GROUP BY segment"

SEGMENT_COUNTS = f"""{WITH_CUSTOMERS}
SELECT segment, count(*) AS customers {_GROUP_BY_SEGMENT} ORDER BY count(*) DESC, segment"""

SEGMENT_PROFILE = f"""{WITH_CUSTOMERS}
SELECT segment, count(*) AS customers, {mean("recency", 1)}, {mean("frequency", 1)},
    {mean("monetary", 1)}
{_GROUP_BY_SEGMENT}"""

SEGMENT_REVENUE = f"""{WITH_CUSTOMERS}
SELECT *, {percent("customers", "sum(customers) OVER ()")} AS customer_pct,
    {percent("revenue", "sum(revenue) OVER ()")} AS revenue_pct
FROM (SELECT segment, count(*) AS customers, {rounded("sum(monetary)", 2)} AS revenue,
          {mean("monetary", 2)}, {mean("frequency", 2)}, {mean("recency", 2)}
      {_GROUP_BY_SEGMENT})
ORDER BY revenue DESC, segment"""

SEGMENT_POSITIONS = f"""{WITH_CUSTOMERS}
SELECT segment, count(*) AS customers, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
    avg(monetary) AS avg_monetary, count(*) / max(count(*)) OVER () AS relative_size
{_GROUP_BY_SEGMENT}"""

SCORE_BOUNDARIES = f"""{WITH_CUSTOMERS}
SELECT metric, score, count(*) AS customers, min(x) AS min_value, max(x) AS max_value
FROM (SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
          unnest([r_score, f_score, m_score]) AS score,
          unnest([recency, frequency, monetary::DOUBLE]) AS x
      FROM customers)
WHERE score IS NOT NULL GROUP BY ALL"""

RFM_SCORE_GRID = f"""{WITH_CUSTOMERS},
cells AS (
    SELECT (range // 25 + 1)::INT AS r_score, (range // 5 % 5 + 1)::INT AS f_score,
        (range % 5 + 1)::INT AS m_score
    FROM range(125))
SELECT r_score, f_score, m_score, {segment()} AS segment, count(customer_id) AS customers,
    coalesce(sum(monetary), 0)::DOUBLE AS revenue
FROM cells LEFT JOIN customers USING (r_score, f_score, m_score)
GROUP BY r_score, f_score, m_score"""

SEGMENT_MONTHLY_SALES = f"""{WITH_CUSTOMERS}
SELECT year_month, segment, {REVENUE}, {ORDERS}, {BUYERS},
    {ratio("revenue", "sum(sum(total_amount)) OVER (PARTITION BY year_month)")} AS revenue_share
FROM clean JOIN customers USING (customer_id)
WHERE year_month IS NOT NULL GROUP BY year_month, segment"""

SEGMENT_TOP_PRODUCTS = f"""{WITH_CUSTOMERS}
SELECT segment,
    row_number() OVER (PARTITION BY segment
        ORDER BY sum(total_amount) DESC, stock_code, description)::INT AS position,
    stock_code, description, {REVENUE}, {UNITS}, {ORDERS}, {BUYERS}
FROM clean JOIN customers USING (customer_id)
WHERE segment IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY segment, stock_code, description QUALIFY position <= 10"""

WIN_BACK_LIST = f"""{WITH_CUSTOMERS}
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS priority, recency,
    monetary::DOUBLE AS monetary,
    (SELECT country FROM clean
     WHERE customer_id = listed.customer_id AND country IS NOT NULL AND invoice_date IS NOT NULL
     ORDER BY invoice_date DESC, country LIMIT 1) AS country,
    (SELECT stock_code FROM clean WHERE customer_id = listed.customer_id AND stock_code IS NOT NULL
     GROUP BY stock_code ORDER BY sum(total_amount) DESC, stock_code LIMIT 1)
        AS favourite_stock_code
FROM customers AS listed WHERE segment = 'At Risk'"""

OVERDUE_CUSTOMERS = f"""{WITH_CUSTOMERS},
rhythms AS (
    SELECT customer_id, list_sort(list(DISTINCT invoice_date::DATE)) AS days
    FROM clean WHERE invoice_date IS NOT NULL GROUP BY customer_id)
SELECT customer_id, segment, monetary::DOUBLE AS monetary, recency, len(days) AS purchase_days,
    list_median([days[n + 1] - days[n] FOR n IN range(1, len(days))]) AS usual_gap_days
FROM customers JOIN rhythms USING (customer_id)
WHERE purchase_days >= 4 AND recency > 3 * usual_gap_days"""

REPEAT_PURCHASE_CURVE = f"""{WITH_CLEAN},
purchases AS (
    SELECT list_sort(list(DISTINCT invoice_date::DATE)) AS dates
    FROM clean WHERE invoice_date IS NOT NULL GROUP BY customer_id),
waits AS (
    SELECT dates[2] - dates[1] AS gap,
        coalesce(gap, (SELECT max(invoice_date)::DATE FROM clean) - dates[1]) AS watched
    FROM purchases),
counts AS (
    SELECT days, count(*) AS waiting, count(*) FILTER (gap = days) AS returned
    FROM (SELECT DISTINCT gap::INT AS days FROM waits) JOIN waits ON watched >= days GROUP BY days)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share
FROM counts ORDER BY days"""

_WITH_HISTORY = f"""{WITH_CLEAN},
month_ends AS (
    SELECT DISTINCT year_month, (last_day(invoice_date) + 1)::TIMESTAMP AS cutoff FROM clean),
known AS (
    SELECT month_ends.*, clean.* EXCLUDE (year_month)
    FROM month_ends JOIN clean ON invoice_date < cutoff),
history AS {scored_subquery(metrics_subquery("known", "cutoff", "year_month, cutoff, customer_id"), "cutoff")}"""

SEGMENT_HISTORY = f"{_WITH_HISTORY} SELECT year_month, {SEGMENT_COLUMNS} FROM history"

SEGMENT_MIGRATION = f"""{_WITH_HISTORY}
SELECT *, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY year_month, from_segment) AS share
FROM (SELECT year_month,
          lag(segment, 1, 'Absent') OVER (PARTITION BY customer_id ORDER BY cutoff) AS from_segment,
          segment AS to_segment
      FROM history)
GROUP BY year_month, from_segment, to_segment"""


def _with_outcomes(days_back: int) -> str:
    cutoff = f"(SELECT max(invoice_date) - INTERVAL {days_back - 1} DAY FROM clean)"
    return f"""{WITH_CLEAN},
    known AS (SELECT * FROM clean WHERE invoice_date < {cutoff}),
    later AS (
        SELECT customer_id, sum(total_amount) AS spend FROM clean
        WHERE invoice_date >= {cutoff} AND invoice_date < {cutoff} + INTERVAL 90 DAY
        GROUP BY customer_id),
    outcomes AS (
        SELECT * FROM {scored_subquery(metrics_subquery("known", cutoff))} LEFT JOIN later USING (customer_id))"""


_SELECT_OUTCOMES = """
SELECT customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    spend IS NOT NULL AS repurchased, coalesce(spend, 0)::DOUBLE AS actual_spend
FROM outcomes"""

CUSTOMER_OUTCOMES = _with_outcomes(90) + _SELECT_OUTCOMES

TRAINING_EXAMPLES = _with_outcomes(180) + _SELECT_OUTCOMES

SEGMENT_BACKTEST = f"""{_with_outcomes(90)}
SELECT segment, count(*) AS customers, count(spend) AS repeat_customers,
    coalesce(sum(spend), 0)::DOUBLE AS later_revenue, repeat_customers / customers AS repeat_rate,
    later_revenue / customers AS revenue_per_customer
FROM outcomes GROUP BY segment"""

COHORT_RETENTION = f"""{WITH_CLEAN},
cohorts AS (
    SELECT customer_id, min(year_month) AS cohort_month, min(invoice_date) AS first_purchase,
        count(*) OVER (PARTITION BY min(year_month)) AS size
    FROM clean GROUP BY customer_id)
SELECT cohort_month, date_diff('month', first_purchase, invoice_date)::INT AS month_offset,
    {BUYERS}, {REVENUE}, size AS cohort_size, customers / size AS retention
FROM clean JOIN cohorts USING (customer_id)
WHERE invoice_date IS NOT NULL GROUP BY cohort_month, month_offset, size"""

REVENUE_BRIDGE = f"""{WITH_CLEAN},
purchases AS (SELECT *, date_trunc('month', invoice_date) AS bought FROM clean),
calendar AS (
    SELECT DISTINCT unnest([bought, bought + INTERVAL 1 MONTH]) AS month FROM purchases),
standings AS (
    SELECT month, customer_id, min(bought) = month AS is_new,
        sum(total_amount) FILTER (bought = month) AS now,
        sum(total_amount) FILTER (bought = month - INTERVAL 1 MONTH) AS earlier
    FROM calendar JOIN purchases ON bought <= month GROUP BY month, customer_id)
SELECT strftime(month, '%Y-%m') AS year_month,
    coalesce(sum(earlier), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(now) FILTER (is_new), 0)::DOUBLE AS new_revenue,
    coalesce(sum(now) FILTER (NOT is_new AND earlier IS NULL), 0)::DOUBLE AS returned_revenue,
    sum(greatest(now - earlier, 0))::DOUBLE AS expansion,
    sum(least(now - earlier, 0))::DOUBLE AS contraction,
    coalesce(-sum(earlier) FILTER (now IS NULL), 0)::DOUBLE AS lapsed_revenue,
    coalesce(sum(now), 0)::DOUBLE AS revenue
FROM standings WHERE month <= (SELECT max(bought) FROM purchases) GROUP BY month ORDER BY month"""

PRICE_TRIM_SENSITIVITY = f"""{WITH_CUSTOMERS},
all_prices AS {normalized_subquery("valid WHERE isfinite(unit_price)")},
untrimmed AS {scored_subquery(metrics_subquery("all_prices"))}
SELECT
    if(trimmed.customer_id IS NULL, 'Absent', coalesce(trimmed.segment, 'Unscored'))
        AS trimmed_segment,
    coalesce(untrimmed.segment, 'Unscored') AS untrimmed_segment, count(*) AS customers,
    coalesce(sum(trimmed.monetary), 0)::DOUBLE AS trimmed_revenue,
    sum(untrimmed.monetary)::DOUBLE AS untrimmed_revenue
FROM untrimmed LEFT JOIN customers AS trimmed USING (customer_id) GROUP BY ALL"""

NET_SPEND_SEGMENTS = f"""{WITH_CUSTOMERS},
refunds AS (
    SELECT customer_id, sum(abs(total_amount)) AS amount
    FROM {normalized_subquery("invoice_lines")} JOIN bounds ON unit_price BETWEEN lower_bound AND upper_bound
    WHERE invoice_no LIKE 'C%' GROUP BY customer_id),
net AS (
    SELECT *, monetary - coalesce(amount, 0) AS spend,
        {quintile("rank() OVER (ORDER BY spend)", "count(*) OVER ()")} AS net_m_score
    FROM customers LEFT JOIN refunds USING (customer_id))
SELECT customer_id, monetary::DOUBLE AS monetary, segment, coalesce(amount, 0)::DOUBLE AS refunded,
    spend::DOUBLE AS net_monetary, net_m_score, {segment(m="net_m_score")} AS net_segment
FROM net"""
