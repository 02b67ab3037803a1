"""DuckDB SQL fragments for the derived tables, shared by the other ``*_sql`` modules."""


def rounded(expr: str, decimals: int) -> str:
    """Build SQL that scales, rounds half to even and scales back, in double precision."""
    return f"round_even(({expr})::DOUBLE * 1e{decimals}, 0) / 1e{decimals}"


def ratio(numerator: str, denominator: str) -> str:
    """Build a double-precision division that returns null for a zero denominator."""
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def percent(numerator: str, denominator: str, decimals: int = 1) -> str:
    """Build a rounded percentage expression."""
    return rounded(f"{ratio(numerator, denominator)} * 100", decimals)


def mean(column: str, decimals: int) -> str:
    """Build a rounded mean aggregate, aliased as ``avg_<column>``."""
    return f"{rounded(ratio(f'sum({column})', 'count(*)'), decimals)} AS avg_{column}"


def days_between(start: str, end: str) -> str:
    """Build SQL for the number of 24-hour periods between two timestamps, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def quintile(rank: str, row_count: str) -> str:
    """Build SQL that maps a 1-based rank to its quintile."""
    return f"greatest(1, ceil(5 * ({rank} - 1) / greatest({row_count} - 1, 1)))::INT"


def segment(r: str = "r_score", f: str = "f_score", m: str = "m_score") -> str:
    """Build a CASE expression that maps the three RFM scores to a segment."""
    total = f"{r} + {f} + {m}"
    return f"""CASE
        WHEN {r} IS NULL THEN NULL
        WHEN {total} >= 12 AND {r} >= 4 THEN 'Champion'
        WHEN {total} >= 10 OR ({r} >= 4 AND {f} >= 3) THEN 'Loyal'
        WHEN {total} >= 8 OR ({r} >= 3 AND {f} >= 2 AND {m} >= 2) THEN 'Potential'
        WHEN {r} <= 2 THEN if({f} >= 2, 'At Risk', 'Lost')
        ELSE 'New' END"""


def metrics_subquery(
    source: str, snapshot: str | None = None, keys: str = "customer_id"
) -> str:
    """Build a subquery that aggregates cleaned invoice lines into customer RFM metrics."""
    snapshot = (
        snapshot or f"(SELECT max(invoice_date) + INTERVAL 24 HOUR FROM {source})"
    )
    return f"""(
        SELECT {keys}, {snapshot} AS snapshot, max(invoice_date) AS last_purchase,
            {days_between("max(invoice_date)", snapshot)} AS recency,
            count(DISTINCT invoice_no) AS frequency, sum(total_amount) AS monetary
        FROM {source} GROUP BY {keys})"""


def scored_subquery(source: str, by: str = "") -> str:
    """Build a subquery that scores and segments an RFM metrics table using window ranking."""
    partition = f"PARTITION BY {by}" if by else ""
    row_count = f"count(*) OVER ({partition})"
    recency_count = f"count(recency) OVER ({partition})"
    recency = quintile(
        f"rank() OVER ({partition} ORDER BY recency NULLS LAST)", recency_count
    )
    frequency = quintile(
        f"row_number() OVER ({partition} ORDER BY frequency, customer_id)", row_count
    )
    monetary = quintile(f"rank() OVER ({partition} ORDER BY monetary)", row_count)
    return f"""(
        SELECT *, r_score + f_score + m_score AS rfm_score, {segment()} AS segment
        FROM (SELECT *, if(recency IS NULL, NULL, 6 - {recency}) AS r_score,
                  {frequency} AS f_score, {monetary} AS m_score
              FROM {source}))"""


def tagged_subquery(source: str) -> str:
    """Build a subquery that tags each raw line with the first ``rule`` it fails.

    Requires the ``bounds`` CTE to be in scope.
    """
    return f"""(
        SELECT *, coalesce({BASIC_RULE}, if(unit_price NOT BETWEEN
            (SELECT lower_bound FROM bounds) AND (SELECT upper_bound FROM bounds),
            'price_outlier', NULL)) AS rule
        FROM {source})"""


def normalized_subquery(source: str) -> str:
    """Build a subquery that normalizes IDs and adds the amount and calendar columns."""
    return f"(SELECT * REPLACE ({NORMALIZED_IDS}), {AMOUNT} AS total_amount, {CALENDAR_COLUMNS} FROM {source})"


STRIPPED_ID = (
    r"regexp_replace(customer_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
)
NORMALIZED_IDS = (
    f"coalesce(invoice_no, 'nan') AS invoice_no, {STRIPPED_ID} AS customer_id"
)
AMOUNT = "quantity::DECIMAL(18, 0) * try_cast(unit_price::VARCHAR AS DECIMAL(20, 4))"
CALENDAR_COLUMNS = """strftime(invoice_date, '%Y-%m') AS year_month, dayname(invoice_date) AS day_of_week,
    hour(invoice_date)::INT AS hour"""
BASIC_RULE = """CASE
    WHEN customer_id IS NULL THEN 'missing_customer'
    WHEN invoice_no LIKE 'C%' THEN 'cancelled'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'non_positive_quantity'
    WHEN unit_price IS NULL OR unit_price <= 0 OR isnan(unit_price) THEN 'non_positive_price' END"""
SEGMENT_COLUMNS = """customer_id, recency, frequency, monetary::DOUBLE AS monetary,
    r_score, f_score, m_score, rfm_score, segment"""

REVENUE = "sum(total_amount)::DOUBLE AS revenue"
UNITS = "sum(quantity)::BIGINT AS units"
ORDERS = "count(DISTINCT invoice_no) AS orders"
BUYERS = "count(DISTINCT customer_id) AS customers"

WITH_CLEAN = f"""
WITH valid AS (SELECT * FROM invoice_lines WHERE ({BASIC_RULE}) IS NULL),
prices AS (SELECT list(unit_price ORDER BY unit_price) AS sorted, count(*) AS n FROM valid),
neighbours AS (
    SELECT p, (n - 1) * p AS place, sorted[floor(place)::INT + 1] AS a,
        sorted[ceil(place)::INT + 1] AS b, if(a = b, a, a + (b - a) * (place % 1)) AS bound
    FROM (SELECT *, unnest([1e-2, 99e-2]) AS p FROM prices)),
bounds AS (SELECT min(bound) AS lower_bound, max(bound) AS upper_bound FROM neighbours),
tagged AS {tagged_subquery("invoice_lines")},
clean AS {normalized_subquery("(SELECT * EXCLUDE (rule) FROM tagged WHERE rule IS NULL)")}"""

WITH_CUSTOMERS = f"""{WITH_CLEAN},
metrics AS {metrics_subquery("clean")},
customers AS {scored_subquery("metrics")}"""

STAGES = "['visit', 'browse', 'cart', 'checkout', 'paid']"
STEPS_CTE = f"""
steps AS (
    SELECT DISTINCT *, list_position({STAGES}, lower(trim(stage, ' '))) AS stage_order
    FROM funnel_events
    WHERE visitor_id IS NOT NULL AND occurred_at IS NOT NULL
        AND stage_order > 0 AND strlen(stage) = length(stage))"""
