"""Principal component analysis and multivariate outlier detection for pollutant readings.

Spark aggregates the readings into an 8 by 8 matrix, and only that matrix is decomposed on the driver.
"""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlens.operators.joins import null_safe_join
from airlens.operators.selection import top_n_rows
from airlens.schemas import GOLD_KEY, POLLUTANTS
from airlens.session import checkpoint

_POLLUTANT_PAIRS = list(combinations_with_replacement(POLLUTANTS, 2))
# Log concentrations are of order 1, so a variance below this is floating-point noise.
_EPSILON = 1e-12


def log_transform_readings(gold: DataFrame) -> DataFrame:
    """Keep readings in which every pollutant is valid, and transform each value to ``ln(1 + value)``."""
    complete = gold.filter(" AND ".join(f"{name} >= 0" for name in POLLUTANTS))
    return complete.selectExpr(
        *GOLD_KEY, *[f"log1p({name}) AS {name}" for name in POLLUTANTS]
    )


def compute_principal_components(gold: DataFrame, num_components: int = 3) -> DataFrame:
    """Return loadings for the leading components of the correlation matrix, or no rows if a pollutant is constant."""
    readings = log_transform_readings(gold)
    # Shift by one reading so that sums of products keep their precision and are 0 for a constant pollutant.
    origin = readings.first() or dict.fromkeys(POLLUTANTS, 0.0)
    shifted = readings.selectExpr(
        *[f"{name} - {origin[name]!r}D AS {name}" for name in POLLUTANTS]
    )
    covariance = _compute_pooled_covariance(_compute_scatter_matrices(shifted))
    loadings = []
    if (np.diag(covariance) > 0).all():
        stddevs = np.sqrt(np.diag(covariance))
        eigenvalues, eigenvectors = np.linalg.eigh(
            covariance / np.outer(stddevs, stddevs)
        )
        for component in range(1, num_components + 1):
            vector, share = eigenvectors[:, -component], float(
                eigenvalues[-component]
            ) / len(POLLUTANTS)
            oriented = vector * np.sign(vector[np.abs(vector).argmax()])
            loadings += [
                (component, name, loading, share)
                for name, loading in zip(POLLUTANTS, oriented.tolist())
            ]
    schema = "component int, pollutant string, loading double, explained_share double"
    return gold.sparkSession.createDataFrame(loadings, schema)


def find_outlier_readings(gold: DataFrame, count: int = 100) -> DataFrame:
    """Return the readings farthest from their location's mean by squared Mahalanobis distance (``score``).

    The covariance matrix is pooled across locations. If it is singular, the result is empty.
    """
    readings = log_transform_readings(gold)
    location_stats = checkpoint(_compute_scatter_matrices(readings, "geo_id"))
    residuals = null_safe_join(
        readings, location_stats.select("geo_id", "mean"), ["geo_id"]
    ).selectExpr(*GOLD_KEY, *[f"{name} - mean.{name} AS {name}" for name in POLLUTANTS])
    eigenvalues, eigenvectors = np.linalg.eigh(
        _compute_pooled_covariance(location_stats)
    )
    if eigenvalues[0] <= _EPSILON:
        scored = residuals.selectExpr(*GOLD_KEY, "0D AS score").limit(0)
    else:
        whitening = (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
        projections = [
            " + ".join(
                f"{weight!r}D * {name}" for weight, name in zip(axis, POLLUTANTS)
            )
            for axis in whitening
        ]
        scored = residuals.selectExpr(
            *GOLD_KEY,
            " + ".join(f"({expr}) * ({expr})" for expr in projections) + " AS score",
        )
    # Sort on the rounded score so floating-point noise cannot break true ties, such as a location's only two readings.
    return top_n_rows(scored, [F.expr("rint(score * 1e8D)").desc(), *GOLD_KEY], count)


def _compute_scatter_matrices(df: DataFrame, *keys: str) -> DataFrame:
    """Compute each group's row count ``n``, ``mean`` and scatter matrix (summed products of deviations)."""
    mean = f"struct({', '.join(f'sum({name}) / count(*) AS {name}' for name in POLLUTANTS)}) AS mean"
    products = [
        f"sum({a} * {b}) - sum({a}) * sum({b}) / count(*) AS {a}_with_{b}"
        for a, b in _POLLUTANT_PAIRS
    ]
    return df.groupBy(*keys).agg(*map(F.expr, ["count(*) AS n", mean, *products]))


def _compute_pooled_covariance(groups: DataFrame) -> np.ndarray:
    """Return the pooled within-group covariance from :func:`_compute_scatter_matrices`, or zeros for empty input."""
    upper_triangle = groups.selectExpr(
        *[f"coalesce(sum({a}_with_{b}) / sum(n), 0D)" for a, b in _POLLUTANT_PAIRS]
    ).first()
    matrix = np.zeros((len(POLLUTANTS), len(POLLUTANTS)))
    matrix[np.triu_indices_from(matrix)] = upper_triangle
    return matrix + np.triu(matrix, 1).T
