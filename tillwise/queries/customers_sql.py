"""DuckDB SQL equivalents of the customer metric and score queries."""

from tillwise.queries.inputs_sql import (
    SEGMENT_COLUMNS,
    WITH_CUSTOMERS,
    metrics_subquery,
    ratio,
    rounded,
    scored_subquery,
)


def _quartile(quantile: float) -> str:
    index = f"((len(sorted) - 1) * {quantile}::DOUBLE)"
    lower = f"sorted[floor({index})::INT + 1]"
    upper = f"sorted[ceil({index})::INT + 1]"
    return rounded(f"{lower} + ({upper} - {lower}) * ({index} % 1)", 2)


SNAPSHOT_DATE = f"{WITH_CUSTOMERS} SELECT max(snapshot) AS snapshot FROM metrics"

RFM_METRICS = (
    f"{WITH_CUSTOMERS} SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM metrics"
)

CUSTOMER_SEGMENTS = f"{WITH_CUSTOMERS} SELECT {SEGMENT_COLUMNS} FROM customers"

SEGMENTS_AT_GIVEN_SNAPSHOT = f"""{WITH_CUSTOMERS},
as_of AS {metrics_subquery("clean", "TIMESTAMP '2024-10-01 12:00:00'")}
SELECT {SEGMENT_COLUMNS} FROM {scored_subquery("as_of")}"""

SEGMENTS_WITHIN_COUNTRY = f"""{WITH_CUSTOMERS},
per_country AS {metrics_subquery("clean", keys="country, customer_id")}
SELECT country, {SEGMENT_COLUMNS} FROM {scored_subquery("per_country", by="country")}
WHERE country IS NOT NULL"""

FREQUENCY_RANK = f"""{WITH_CUSTOMERS}
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank
FROM metrics"""

RECENCY_SCORE = f"SELECT customer_id, recency, r_score FROM ({CUSTOMER_SEGMENTS})"

FREQUENCY_SCORE = f"SELECT customer_id, frequency, f_score FROM ({CUSTOMER_SEGMENTS})"

MONETARY_SCORE = f"SELECT customer_id, monetary, m_score FROM ({CUSTOMER_SEGMENTS})"

RFM_TOTAL_SCORE = f"""
SELECT customer_id, r_score, f_score, m_score, rfm_score FROM ({CUSTOMER_SEGMENTS})"""

RFM_OVERVIEW = f"""{WITH_CUSTOMERS}
SELECT max(snapshot) AS snapshot, count(*) AS customers, min(rfm_score) AS min_score,
    max(rfm_score) AS max_score
FROM customers"""

DESCRIBE_RFM = f"""{WITH_CUSTOMERS},
observations AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
        unnest([recency, frequency, monetary]) AS x
    FROM metrics),
summaries AS (
    SELECT metric, count(x) AS value_count, sum(x) AS total, stddev_samp(x) AS deviation,
        list(x::DOUBLE ORDER BY x) FILTER (x IS NOT NULL) AS sorted
    FROM (VALUES ('recency'), ('frequency'), ('monetary')) names(metric)
    LEFT JOIN observations USING (metric) GROUP BY metric)
SELECT metric, value_count, {rounded(ratio("total", "value_count"), 2)} AS mean,
    {rounded("deviation", 2)} AS std, {_quartile(0)} AS min_value, {_quartile(0.25)} AS p25,
    {_quartile(0.5)} AS p50, {_quartile(0.75)} AS p75, {_quartile(1)} AS max_value
FROM summaries"""

_WITH_SERIES = f"""{WITH_CUSTOMERS},
observations AS (
    SELECT unnest(['recency', 'frequency', 'log_monetary']) AS series,
        unnest([recency, frequency, ln(1 + monetary::DOUBLE)]) AS x
    FROM metrics)"""

RFM_MEDIANS = f"""{_WITH_SERIES}
SELECT series, count(x) AS value_count, median(x) AS median
FROM (VALUES ('recency'), ('frequency'), ('log_monetary')) names(series)
LEFT JOIN observations USING (series) GROUP BY series"""

RFM_HISTOGRAMS = f"""{_WITH_SERIES},
ranges AS (
    SELECT series, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS low,
        max(x) + margin AS high, unnest(range(40))::INT AS bin_no
    FROM observations WHERE x IS NOT NULL GROUP BY series),
bins AS (
    SELECT series, bin_no, low + bin_no * ((high - low) / 40) AS lower_edge,
        if(bin_no = 39, high, low + (bin_no + 1) * ((high - low) / 40)) AS upper_edge
    FROM ranges)
SELECT bins.*, count(x) AS customers
FROM bins LEFT JOIN observations
    ON bins.series = observations.series AND x >= lower_edge AND (x < upper_edge OR bin_no = 39)
GROUP BY ALL"""

RFM_CORRELATION = f"""{WITH_CUSTOMERS},
cells AS (
    SELECT ['recency', 'frequency', 'monetary', 'rfm_score'] AS names,
        range // 4 + 1 AS i, range % 4 + 1 AS j
    FROM range(16)),
observations AS (
    SELECT names[i] AS metric_a, names[j] AS metric_b, x[i] AS a, x[j] AS b
    FROM cells LEFT JOIN
        (SELECT [recency, frequency, monetary::DOUBLE, rfm_score] AS x FROM customers)
        ON x[i] IS NOT NULL AND x[j] IS NOT NULL)
SELECT metric_a, metric_b, count(a) AS customers,
    if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM observations GROUP BY ALL"""

REVENUE_CONCENTRATION = f"""{WITH_CUSTOMERS},
ranked AS (
    SELECT monetary, row_number() OVER (ORDER BY monetary DESC) AS place, count(*) OVER () AS n
    FROM metrics)
SELECT range::INT AS top_percent, count(*) AS customers, sum(monetary)::DOUBLE AS revenue,
    min(monetary)::DOUBLE AS min_monetary,
    {ratio("revenue", "SELECT sum(monetary) FROM metrics")} AS revenue_share
FROM range(1, 101) JOIN ranked ON place <= (n * range + 99) // 100
GROUP BY range"""
