"""Which centre a row's point belongs to, as expressions that stay inside the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.clustering.features import FEATURES
from tillwise.operators.rfm import METRICS

CENTRE_COLUMNS = tuple(f"centre_{name}" for name in METRICS)
CENTRE_SCHEMA = ", ".join(
    ["cluster int", *(f"{name} double" for name in CENTRE_COLUMNS)]
)

# A coordinate is a number, or a SQL expression where each row brings its own centres.
Centres = Sequence[Sequence[float | str]]


def nearest_centre(centres: Centres) -> Column:
    """The number of the centre nearest to a row's point, the lowest on ties; null without one."""
    distances = _squared_distances(centres)
    return F.expr(f"int(array_position({distances}, array_min({distances})) - 1)")


def distance_to_nearest(centres: Centres) -> Column:
    """The Euclidean distance from a row's point to the nearest centre."""
    return F.expr(f"sqrt(array_min({_squared_distances(centres)}))")


def _squared_distances(centres: Centres) -> str:
    def to(centre: Sequence[float | str]) -> str:
        coordinates = [x if isinstance(x, str) else f"{float(x)!r}D" for x in centre]
        gaps = [
            f"({name} - {x})" for name, x in zip(FEATURES, coordinates, strict=True)
        ]
        return " + ".join(f"{gap} * {gap}" for gap in gaps)

    return f"CAST(array({', '.join(map(to, centres))}) AS array<double>)"
