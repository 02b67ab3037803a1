"""K-means from predefined centres, which keeps cluster IDs stable across runs."""

import numpy as np
from pyspark.sql import DataFrame

from tillwise.clustering import kmeans
from tillwise.clustering.centres import (
    CENTRE_SCHEMA,
    Centres,
    distance_to_nearest,
    nearest_centre,
)
from tillwise.clustering.features import FEATURES
from tillwise.clustering.kmeans import KMeansInit
from tillwise.distributed.constants import literal_table
from tillwise.distributed.joins import join_dimension

# Standardized recency, frequency and spend for four customer profiles: lapsed low spenders, new
# customers, at-risk regulars and active high spenders.
DEFAULT_CENTRES = (
    (0.8, -0.8, -1.0),
    (-0.9, -0.4, -0.4),
    (0.4, 0.3, 0.5),
    (-1.2, 1.6, 1.3),
)


def assign_nearest_centre(
    points: DataFrame, centres: Centres = DEFAULT_CENTRES
) -> DataFrame:
    """Add the ``cluster`` ID of the nearest centre and the ``distance`` to it."""
    return points.withColumns(
        {"cluster": nearest_centre(centres), "distance": distance_to_nearest(centres)}
    )


def kmeans_from_given_centres(
    points: DataFrame, centres: Centres = DEFAULT_CENTRES
) -> DataFrame:
    """Fit from ``centres`` and return each cluster's centre, size, inertia and iteration count."""
    [fit] = kmeans.refine_centres(
        kmeans.to_weighted_points(points), [KMeansInit(np.array(centres, dtype=float))]
    )
    clusters = zip(fit.centres.tolist(), fit.sizes.tolist(), fit.inertias.tolist())
    rows = [
        (cluster_id, *centre, size, inertia, fit.rounds)
        for cluster_id, (centre, size, inertia) in enumerate(clusters)
    ]
    schema = f"{CENTRE_SCHEMA}, customers bigint, inertia double, rounds int"
    return literal_table(points.sparkSession, rows if fit.sizes.any() else [], schema)


def kmeans_by_country(
    points: DataFrame, centres: Centres = DEFAULT_CENTRES
) -> DataFrame:
    """Fit one model per country, starting from ``centres``, and assign customers to clusters.

    The data stays distributed, and each iteration updates all countries in a single pass.
    """
    initial_centres = np.array(centres, dtype=float)
    points = points.select("country", "customer_id", *FEATURES).dropna(subset="country")
    countries = sorted(
        row.country for row in points.select("country").distinct().collect()
    )
    inits = [KMeansInit(initial_centres, country) for country in countries]
    fits = kmeans.refine_centres(
        kmeans.to_weighted_points(points, group="country"), inits
    )
    models_df = literal_table(
        points.sparkSession,
        [
            (country, fit.centres.tolist(), fit.rounds)
            for country, fit in zip(countries, fits)
        ],
        "country string, centres array<array<double>>, rounds int",
    )
    centre_exprs = [
        [f"centres[{cluster_id}][{axis}]" for axis in range(len(FEATURES))]
        for cluster_id in range(len(initial_centres))
    ]
    return join_dimension(points, models_df, "country").select(
        "country",
        "customer_id",
        nearest_centre(centre_exprs).alias("cluster"),
        "rounds",
    )
