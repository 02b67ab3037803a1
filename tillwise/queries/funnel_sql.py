"""DuckDB SQL equivalents of the funnel queries."""

from tillwise.queries.inputs_sql import (
    STAGES,
    STEPS_CTE,
    STRIPPED_ID,
    WITH_CLEAN,
    WITH_CUSTOMERS,
    percent,
    ratio,
    rounded,
)


def _stage_rows(user_counts: str, source: str, keys: str = "") -> str:
    return f"""
    SELECT {keys} unnest(range(1, 6))::INT AS stage_order, unnest({STAGES}) AS stage,
        floor(unnest({user_counts}))::BIGINT AS users
    FROM {source}"""


def _with_rates(stages_query: str, partition_clause: str = "") -> str:
    return f"""
    SELECT *, {percent("users", "first(users) OVER funnel")} AS overall_pct,
        if(stage_order = 1, 100, {percent("users", "lag(users) OVER funnel")}) AS step_pct,
        {rounded("100 - step_pct", 1)} AS loss_pct
    FROM ({stages_query}) WINDOW funnel AS ({partition_clause} ORDER BY stage_order) ORDER BY stage_order"""


_WITH_ESTIMATE = f"""{WITH_CLEAN},
estimate AS (
    SELECT count(DISTINCT customer_id)::DOUBLE AS paid, floor(paid / 0.38) AS checkout,
        floor(checkout / 0.60) AS cart, floor(cart / 0.50) AS browse, floor(browse / 0.68) AS visit
    FROM clean)"""

ESTIMATE_FUNNEL = _WITH_ESTIMATE + _stage_rows(
    "[visit, browse, cart, checkout, paid]", "estimate"
)

ESTIMATE_FUNNEL_COMPOUND = _WITH_ESTIMATE + _stage_rows(
    """[paid / 0.38 / 0.60 / 0.50 / 0.68, paid / 0.38 / 0.60 / 0.50, paid / 0.38 / 0.60,
        paid / 0.38, paid]""",
    "estimate",
)

CONVERSION_FUNNEL = _with_rates(ESTIMATE_FUNNEL)

CONVERSION_FUNNEL_COMPOUND = _with_rates(ESTIMATE_FUNNEL_COMPOUND)

FUNNEL_KPIS = f"""{_WITH_ESTIMATE}
SELECT paid::BIGINT AS paying_users,
    {rounded("(1 - checkout / nullif(cart, 0)) * 100", 1)} AS cart_to_checkout_loss,
    {percent("paid", "visit")} AS overall_conversion
FROM estimate"""

FUNNEL_BOTTLENECKS = f"""
SELECT stage_order, stage, users,
    {ratio("users", "first(users) OVER (ORDER BY stage_order)")} AS relative_size,
    loss_pct, coalesce(loss_pct > 50, false) AS is_bottleneck
FROM ({CONVERSION_FUNNEL}) ORDER BY stage_order"""

_WITH_REACHED = f"""
WITH RECURSIVE {STEPS_CTE},
reached AS (
    SELECT visitor_id, 1 AS stage_order, min(occurred_at) AS since,
        first(country ORDER BY occurred_at, event_id) AS country
    FROM steps WHERE stage_order = 1 GROUP BY visitor_id
    UNION ALL
    SELECT visitor_id, steps.stage_order, min(occurred_at), reached.country
    FROM reached JOIN steps USING (visitor_id)
    WHERE steps.stage_order = reached.stage_order + 1 AND occurred_at >= since
    GROUP BY ALL)"""

_VISITORS = (
    f"[{', '.join(f'count(*) FILTER (stage_order = {n})' for n in range(1, 6))}]"
)

MEASURED_FUNNEL = _with_rates(
    _WITH_REACHED
    + _stage_rows("counts", f"(SELECT {_VISITORS} AS counts FROM reached)")
)

_VISITORS_PER_SEGMENT = f"""(
    SELECT {_VISITORS} AS counts,
        CASE WHEN account IS NULL THEN 'Guest' WHEN frequency IS NULL THEN 'Absent'
             ELSE coalesce(segment, 'Unscored') END AS segment
    FROM (SELECT visitor_id, last(id ORDER BY occurred_at, event_id) FILTER (id <> '') AS account
          FROM (SELECT *, {STRIPPED_ID} AS id FROM steps) GROUP BY visitor_id)
    LEFT JOIN reached USING (visitor_id)
    LEFT JOIN ({WITH_CUSTOMERS} SELECT * FROM customers) ON customer_id = account
    GROUP BY 2)"""

FUNNEL_BY_SEGMENT = _with_rates(
    _WITH_REACHED + _stage_rows("counts", _VISITORS_PER_SEGMENT, "segment,"),
    "PARTITION BY segment",
)

FUNNEL_RATE_CHECK = f"""{_WITH_REACHED}
SELECT country, {STAGES}[step + 1] AS stage, counts[step] AS entered,
    counts[step + 1] AS converted, {ratio("converted", "entered")} AS measured_rate,
    [0.68, 0.50, 0.60, 0.38][step]::DOUBLE AS assumed_rate, measured_rate / assumed_rate AS ratio
FROM (SELECT country, {_VISITORS} AS counts, unnest(range(1, 5)) AS step
      FROM reached WHERE country IS NOT NULL GROUP BY country)"""

FUNNEL_SESSIONS = f"""
WITH {STEPS_CTE},
pauses AS (
    SELECT *, occurred_at - lag(occurred_at) OVER (PARTITION BY visitor_id ORDER BY occurred_at)
        > INTERVAL 30 MINUTE AS after_pause
    FROM steps),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY visitor_id ORDER BY occurred_at) AS n
    FROM pauses)
SELECT visitor_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
    count(*) AS event_count, {STAGES}[max(stage_order)] AS furthest_stage
FROM numbered GROUP BY visitor_id, n"""

ABANDONED_CARTS = f"""{WITH_CUSTOMERS}, {STEPS_CTE},
signed_in AS (
    SELECT *, max(occurred_at) FILTER (stage_order = 3) OVER account AS last_cart_at,
        max(occurred_at) FILTER (stage_order = 5) OVER account AS last_paid_at
    FROM (SELECT * REPLACE ({STRIPPED_ID} AS customer_id) FROM steps)
    WHERE customer_id <> '' WINDOW account AS (PARTITION BY customer_id))
SELECT customer_id, last_cart_at,
    count(*) FILTER (stage_order = 3 AND (occurred_at <= last_paid_at) IS NOT TRUE)
        AS open_cart_events,
    bool_or(stage_order = 4 AND occurred_at >= last_cart_at) AS reached_checkout,
    segment, monetary::DOUBLE AS monetary
FROM signed_in LEFT JOIN customers USING (customer_id)
GROUP BY ALL HAVING open_cart_events > 0"""
