"""DuckDB SQL reference implementations of the clustering queries that need no model fitting."""

from tillwise.queries.inputs_sql import WITH_CUSTOMERS, mean, rounded


def _z_score(metric: str) -> str:
    x = f"log_{metric}"
    return f"""if(min({x}) OVER () = max({x}) OVER (), 0,
        ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER ()) AS z_{metric}"""


_WITH_POINTS = f"""{WITH_CUSTOMERS},
logs AS (
    SELECT *, ln(1 + recency) AS log_recency, ln(1 + frequency) AS log_frequency,
        ln(1 + monetary::DOUBLE) AS log_monetary
    FROM customers WHERE recency IS NOT NULL),
features AS (
    SELECT *, {_z_score("recency")}, {_z_score("frequency")}, {_z_score("monetary")}
    FROM logs),
measured AS (
    SELECT *, [list_distance(point, centre) FOR centre IN
        [[0.8, -0.8, -1.0], [-0.9, -0.4, -0.4], [0.4, 0.3, 0.5], [-1.2, 1.6, 1.3]]::DOUBLE[][]]
        AS distances
    FROM (SELECT *, [z_recency, z_frequency, z_monetary] AS point FROM features)),
points AS (
    SELECT *, list_min(distances) AS distance, list_position(distances, distance) - 1 AS cluster
    FROM measured)"""

LOG_FEATURES = f"""{_WITH_POINTS}
SELECT customer_id, log_recency, log_frequency, log_monetary FROM logs"""

CLUSTER_FEATURES = f"""{_WITH_POINTS}
SELECT customer_id, log_recency, log_frequency, log_monetary, z_recency, z_frequency, z_monetary
FROM features"""

NEAREST_CENTRE_CLUSTERS = (
    f"{_WITH_POINTS} SELECT customer_id, cluster, distance FROM points"
)

CLUSTER_INERTIA = f"""{_WITH_POINTS},
members AS (
    SELECT point, unnest(['cluster', 'segment']) AS labelling,
        unnest([cluster::VARCHAR, segment]) AS label
    FROM points),
centred AS (
    SELECT *, [avg(point[1]) OVER own, avg(point[2]) OVER own, avg(point[3]) OVER own] AS centre
    FROM members WINDOW own AS (PARTITION BY labelling, label))
SELECT labelling, label, count(*) AS customers, sum(list_distance(point, centre) ** 2) AS inertia
FROM centred GROUP BY ALL"""

SAMPLED_SILHOUETTE = f"""{_WITH_POINTS},
drawn AS (SELECT * FROM points ORDER BY md5('42:' || customer_id), customer_id LIMIT 1000),
to_cluster AS (
    SELECT a.customer_id, a.cluster, b.cluster = a.cluster AS is_own,
        avg(list_distance(a.point, b.point)) AS mean_distance
    FROM drawn AS a LEFT JOIN drawn AS b ON a.customer_id <> b.customer_id
    GROUP BY a.customer_id, a.cluster, b.cluster)
SELECT customer_id, cluster, min(mean_distance) FILTER (is_own) AS own_distance,
    min(mean_distance) FILTER (NOT is_own) AS other_distance,
    CASE WHEN other_distance IS NULL THEN NULL
         WHEN own_distance IS NULL OR own_distance + other_distance = 0 THEN 0
         ELSE (other_distance - own_distance) / greatest(own_distance, other_distance)
    END AS silhouette
FROM to_cluster GROUP BY customer_id, cluster"""

CLUSTER_PROFILE = f"""{_WITH_POINTS}
SELECT cluster, count(*) AS customers, {mean("recency", 2)}, {mean("frequency", 2)},
    {mean("monetary", 2)}, {mean("rfm_score", 2)}
FROM points GROUP BY cluster"""

SEGMENT_CLUSTER_CROSSTAB = f"""{_WITH_POINTS}
SELECT segment, candidate AS cluster, count(*) FILTER (member_of = candidate) AS customers,
    {rounded("customers / count(*)", 3)} AS share
FROM (SELECT segment, cluster AS member_of,
          unnest((SELECT list(DISTINCT cluster) FROM points)) AS candidate
      FROM points)
GROUP BY segment, candidate"""

SEGMENT_CLUSTER_AGREEMENT = f"""
SELECT segment, first(cluster ORDER BY share DESC, cluster) AS dominant_cluster,
    max(share) AS share, max(share) > 0.5 AS agrees
FROM ({SEGMENT_CLUSTER_CROSSTAB}) GROUP BY segment"""
