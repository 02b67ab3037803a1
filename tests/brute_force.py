"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import csv
import io
import re
from datetime import datetime

import numpy as np

from tests.shops import HEADER

HEADER_COLUMNS = HEADER.split(",")
MISSING_VALUES = {
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}


def standardize(metrics: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    """Log-scale and standardize the columns, using the statistics of ``reference`` if given."""
    logs = np.log1p(np.asarray(metrics, float))
    reference_logs = (
        logs if reference is None else np.log1p(np.asarray(reference, float))
    )
    is_constant = np.ptp(reference_logs, axis=0) == 0
    means = np.where(is_constant, reference_logs[0], reference_logs.mean(axis=0))
    return (logs - means) / np.where(is_constant, 1, reference_logs.std(axis=0))


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return ((np.asarray(points)[:, None] - np.asarray(other_points)[None]) ** 2).sum(
        axis=2
    )


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


def inertia(points: np.ndarray, centroids: np.ndarray) -> float:
    return squared_distances(points, centroids).min(axis=1).sum()


def run_lloyd(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """Run Lloyd's algorithm with tolerance 1e-4 and return the centroids and iteration count."""
    centroids = np.array(centroids, float)
    for n_iter in range(1, 301):
        labels = nearest(points, centroids)
        prev_centroids = centroids.copy()
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)
        if ((centroids - prev_centroids) ** 2).sum() <= 1e-4:
            break
    return centroids, n_iter


def best_kmeans_inertia(points: np.ndarray, k: int) -> float:
    """Return the lowest inertia over ten k-means++ initializations."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centroids = [rng.choice(points)]
        while (
            len(centroids) < k
            and (sq_dists := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids.append(rng.choice(points, p=sq_dists / sq_dists.sum()))
        inertias.append(inertia(points, run_lloyd(points, centroids)[0]))
    return min(inertias)


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise distances."""
    _, cluster_ids, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    scores = np.zeros(len(points))
    for index, (point, cluster) in enumerate(zip(points, cluster_ids)):
        sums = np.bincount(cluster_ids, np.linalg.norm(points - point, axis=1))
        if sizes[cluster] > 1:
            intra = sums[cluster] / (sizes[cluster] - 1)
            inter = np.delete(sums / sizes, cluster).min()
            scores[index] = (inter - intra) / (max(intra, inter) or 1)
    return scores


def parse_export(content: bytes) -> tuple[str, list[tuple | None]]:
    """Return a point-of-sale CSV's status and raw records (``None`` if one has extra fields)."""
    buffer = io.StringIO(content.decode("latin-1"), newline="")
    records = [record for record in csv.reader(buffer) if record]
    if not records:
        return "empty", []
    header = [name.strip() for name in records[0]]
    if any(header.count(name) != 1 for name in HEADER_COLUMNS):
        return "refused", []

    def align_to_schema(record: list[str]) -> tuple | None:
        fields = {
            name: field
            for name, field in zip(header, record)
            if field not in MISSING_VALUES
        }
        return (
            tuple(map(fields.get, HEADER_COLUMNS))
            if len(record) <= len(header)
            else None
        )

    return "accepted", [align_to_schema(record) for record in records[1:]]


def typed_record(record: tuple) -> tuple | None:
    """Parse a raw record's quantity, date and price. Return ``None`` if any is malformed."""
    quantity, date, price = record[3:6]
    try:
        parsed = (
            quantity and _parse_integer(quantity),
            date and _parse_timestamp(date),
            price and _parse_decimal(price),
        )
    except ValueError:
        return None
    return (*record[:3], *parsed, *record[6:])


def _parse_integer(text: str) -> int:
    if set(text) - set("0123456789+- ") or not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def _parse_decimal(text: str) -> float:
    if set(text) - set("0123456789+-.eE "):
        raise ValueError(text)
    return float(text)


def _parse_timestamp(text: str) -> datetime:
    text = text.strip(" ")
    if re.fullmatch(r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d", text):
        return datetime.fromisoformat(text)
    if re.fullmatch(r"\S+ \d+:\d\d", text):
        return datetime.strptime(text, "%m/%d/%Y %H:%M")
    raise ValueError(text)
