"""Batched k-means that fits many models in shared passes over the data.

An elbow table needs 70 fits of about 40 iterations each. Running them sequentially, as MLlib does,
takes thousands of Spark jobs, so here all runs share their passes. As in k-means|| (Bahmani et al.
2012), two passes sample candidate centres and a third weights them. Each run is seeded and fitted
locally on those candidates. All runs are then refined together on the full dataset, using one job
per iteration that collects only per-cluster totals.
"""

from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.clustering import kernels
from tillwise.clustering.centres import distance_to_nearest, nearest_centre
from tillwise.clustering.features import FEATURES
from tillwise.distributed.workspace import cached

# Default hyperparameters. A fit converges when the sum of squared centre shifts is <= TOLERANCE.
DEFAULT_K = 4
SEED = 42
N_INIT = 10
MAX_ITERATIONS = 300
TOLERANCE = 1e-4

# Number of distinct candidates sampled per group in each pass, if the group has that many.
CANDIDATES_PER_PASS = 800
_SAMPLING_PASSES = 2

# A point this close to a centre is treated as equal to it, allowing for rounding error in the mean.
SAME_POINT_TOLERANCE = 1e-11


class KMeansSpec(NamedTuple):
    """Parameters for fitting ``k`` clusters to one group, initialized using ``seed``."""

    k: int
    seed: int = SEED
    group: Hashable = 0


class KMeansInit(NamedTuple):
    """Initial centres for a k-means run on one group."""

    centres: np.ndarray
    group: Hashable = 0


@dataclass(frozen=True)
class Fit:
    """Result of a k-means run: final centres, per-cluster totals and iteration count."""

    centres: np.ndarray
    totals: np.ndarray
    rounds: int

    @property
    def sizes(self) -> np.ndarray:
        return self.totals[:, 0].astype(np.int64)

    @property
    def inertias(self) -> np.ndarray:
        return self.totals[:, 1]

    @property
    def inertia(self) -> float:
        return float(self.inertias.sum())

    def ordered(self) -> "Fit":
        """Return a copy with the clusters sorted by their last coordinate (spend)."""
        order = np.lexsort(self.centres.T)
        return Fit(self.centres[order], self.totals[order], self.rounds)


def to_weighted_points(
    points: DataFrame, group: str = "0", weight: str = "1"
) -> DataFrame:
    """Select the k-means input: the features plus the ``group`` and ``weight`` SQL expressions."""
    return points.selectExpr(
        f"{group} AS group", f"double({weight}) AS weight", *FEATURES
    )


def refine_centres(
    points: DataFrame,
    inits: Sequence[KMeansInit],
    max_iter: int = MAX_ITERATIONS,
    tolerance: float = TOLERANCE,
) -> list[Fit]:
    """Run Lloyd's algorithm from each initialization on the output of ``to_weighted_points``.

    Runs share passes over the data but converge independently. Each takes one extra pass to
    compute the totals for its final centres. Cluster IDs are preserved.
    """
    with cached(points):
        return _run_iterations(points, inits, max_iter, tolerance)


def _run_iterations(
    points: DataFrame,
    inits: Sequence[KMeansInit],
    max_iter: int,
    tolerance: float = TOLERANCE,
) -> list[Fit]:
    active_runs = dict(enumerate(inits))
    converged: set[int] = set()
    fits: dict[int, Fit] = {}
    iteration = 0
    while active_runs:
        for run_id, totals in _aggregate_cluster_totals(points, active_runs).items():
            run = active_runs.pop(run_id)
            if run_id in converged or iteration == max_iter:
                fits[run_id] = Fit(run.centres, totals, iteration)
                continue
            new_centres = kernels.cluster_means(totals, run.centres)
            active_runs[run_id] = KMeansInit(new_centres, run.group)
            if ((new_centres - run.centres) ** 2).sum() <= tolerance:
                converged.add(run_id)
        iteration += 1
    return [fits[run_id] for run_id in range(len(inits))]


def _aggregate_cluster_totals(
    points: DataFrame, runs: dict[int, KMeansInit]
) -> dict[int, np.ndarray]:
    """Compute the totals per run and cluster in one pass, pre-aggregating within each partition."""
    features = list(FEATURES)
    runs_by_group: dict[Hashable, list] = {}
    for run_id, run in runs.items():
        runs_by_group.setdefault(run.group, []).append((run_id, run.centres))

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        partial_totals = {}
        for batch in batches:
            for group, pdf in batch.groupby("group", sort=False):
                values = np.asfortranarray(pdf[features])
                weights = pdf["weight"].to_numpy()
                for run_id, centres in runs_by_group.get(group, ()):
                    totals = kernels.cluster_totals(values, weights, centres)
                    partial_totals[run_id] = partial_totals.get(run_id, 0) + totals
        if partial_totals:
            yield pd.DataFrame(
                (run_id, cluster_id, *row)
                for run_id, totals in partial_totals.items()
                for cluster_id, row in enumerate(totals)
            )

    sum_cols = ["weight", "inertia", *features]
    schema = ", ".join(
        ["start int", "cluster int", *(f"{name} double" for name in sum_cols)]
    )
    totals_df = (
        points.mapInPandas(aggregate_partition, schema)
        .groupBy("start", "cluster")
        .sum(*sum_cols)
    )
    totals = {
        run_id: np.zeros((len(run.centres), len(sum_cols)))
        for run_id, run in runs.items()
    }
    for run_id, cluster_id, *row in totals_df.collect():
        totals[run_id][cluster_id] = row
    return totals


def find_best_fits(
    points: DataFrame,
    specs: Sequence[KMeansSpec],
    n_init: int = N_INIT,
    max_iter: int = MAX_ITERATIONS,
) -> dict[KMeansSpec, Fit]:
    """Return each spec's best fit out of ``n_init`` runs, by inertia over all its group's points.

    A group with fewer than ``k`` distinct points gets one cluster per distinct point. Specs whose
    group is empty are omitted from the result.
    """
    if n_init < 1 or any(spec.k < 1 for spec in specs):
        raise ValueError("a fit needs at least one start and one cluster")
    with cached(points):
        inits = _build_initializations(points, specs, n_init, max_iter)
        fits = _run_iterations(points, [init for _, init in inits], max_iter)
        best_fits: dict[KMeansSpec, Fit] = {}
        for (spec, _), fit in zip(inits, fits):
            best_fits[spec] = min(
                best_fits.get(spec, fit), fit, key=lambda x: x.inertia
            )
        return {
            spec: reseed_empty_clusters(points, fit, spec, max_iter).ordered()
            for spec, fit in best_fits.items()
        }


def reseed_empty_clusters(
    points: DataFrame, fit: Fit, spec: KMeansSpec, max_iter: int = MAX_ITERATIONS
) -> Fit:
    """Reseed empty or missing clusters from the farthest point and refit until ``k`` are non-empty.

    Stops early only if every point coincides with a centre. Other clusters keep their IDs.
    """
    group_df = points.where(F.col("group") == spec.group)
    while np.count_nonzero(fit.sizes) < spec.k:
        distances_df = group_df.select(
            distance_to_nearest(fit.centres).alias("gap"), *FEATURES
        )
        farthest = distances_df.orderBy(F.desc("gap"), *FEATURES).first()
        if farthest is None or farthest.gap <= SAME_POINT_TOLERANCE:
            break
        cluster_id = np.append(fit.sizes, 0).argmin()
        centres = np.vstack(
            [fit.centres[:cluster_id], farthest[1:], fit.centres[cluster_id + 1 :]]
        )
        [fit] = _run_iterations(group_df, [KMeansInit(centres, spec.group)], max_iter)
    return fit


def _sample_candidates(
    points: DataFrame,
    candidates: dict[Hashable, np.ndarray],
    sample_size: int,
    pass_index: int,
) -> dict[Hashable, np.ndarray]:
    """Add ``sample_size`` candidates per group, weighted by squared distance to the existing ones.

    Uses weighted reservoir sampling with exponential keys hashed from the coordinates, so the
    sample is independent of partitioning. Each task emits only its top ``sample_size`` per group.
    """
    features = list(FEATURES)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(pass_index), *features), 12) + 0.5
    ) / 2.0**52

    def sample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reservoirs = {}
        for batch in batches:
            for group, pdf in batch.drop_duplicates().groupby("group", sort=False):
                if group in candidates:
                    _, distances = kernels.nearest(
                        np.asfortranarray(pdf[features]), candidates[group]
                    )
                    pdf = pdf.assign(time=pdf["time"] / distances)[distances > 0]
                combined = pd.concat([reservoirs.get(group), pdf]).drop_duplicates()
                reservoirs[group] = combined.nsmallest(sample_size, "time")
        yield from reservoirs.values()

    keyed_df = points.select("group", (-F.ln(uniform_hash)).alias("time"), *features)
    rank = F.dense_rank().over(Window.partitionBy("group").orderBy("time", *features))
    sampled_df = keyed_df.mapInPandas(sample_partition, keyed_df.schema)
    ranked_df = sampled_df.select("group", rank.alias("rank"), *features)
    merged = {group: coords.tolist() for group, coords in candidates.items()}
    for group, _, *point in sorted(
        ranked_df.where(F.col("rank") <= sample_size).distinct().collect()
    ):
        merged.setdefault(group, []).append(point)
    return {group: np.array(coords) for group, coords in merged.items()}


def _build_initializations(
    points: DataFrame, specs: Sequence[KMeansSpec], n_init: int, max_iter: int
) -> list[tuple[KMeansSpec, KMeansInit]]:
    """Fit initial centres locally on sampled candidates, deduplicating identical results per spec.

    A group has fewer than ``k`` candidates only if it has fewer than ``k`` distinct points.
    """
    candidates, sample_size = {}, max(
        [CANDIDATES_PER_PASS, *(spec.k for spec in specs)]
    )
    for pass_index in range(_SAMPLING_PASSES):
        candidates = _sample_candidates(points, candidates, sample_size, pass_index)
    candidate_runs = dict(
        enumerate(KMeansInit(coords, group) for group, coords in candidates.items())
    )
    inits = {}
    for run_id, totals in _aggregate_cluster_totals(points, candidate_runs).items():
        coords, group = candidate_runs[run_id]
        means = np.asfortranarray(kernels.cluster_means(totals, coords))
        weights = totals[:, 0]
        for spec, init_index in product(specs, range(n_init)):
            if spec.group == group:
                rng = np.random.default_rng([spec.seed, spec.k, init_index])
                centres = kernels.kmeans_plus_plus(
                    means, weights, min(spec.k, len(means)), rng
                )
                centres = kernels.run_lloyd(means, weights, centres, max_iter)
                centres = centres[np.lexsort(centres.T)]
                inits[spec, centres.tobytes()] = KMeansInit(centres, group)
    return [(spec, init) for (spec, _), init in inits.items()]


def fit_centres(
    points: DataFrame, k: int = DEFAULT_K, seed: int = SEED, n_init: int = N_INIT
) -> list[list[float]]:
    """Return centres from the best of ``n_init`` fits by ascending spend, or [] for empty input."""
    fit = find_best_fits(to_weighted_points(points), [KMeansSpec(k, seed)], n_init).get(
        KMeansSpec(k, seed)
    )
    return fit.centres.tolist() if fit else []


def kmeans_clusters(
    points: DataFrame, k: int = DEFAULT_K, seed: int = SEED, n_init: int = N_INIT
) -> DataFrame:
    """Add a ``cluster`` column, from 0 for the lowest spenders to ``k - 1`` for the highest."""
    return points.withColumn(
        "cluster", nearest_centre(fit_centres(points, k, seed, n_init))
    )
