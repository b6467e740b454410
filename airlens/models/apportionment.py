"""Source apportionment by non-negative matrix factorisation, a standard receptor model (Paatero, 1994).

Each location's mean levels are modelled as a non-negative combination of a few source profiles. The fit
uses alternating least squares: executors solve each location's contributions for the current profiles and
aggregate the normal equations, then the driver solves that small system to update the profiles. A pollutant
that a location never reports is excluded from its equations.
"""

import logging
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airlens.models.profiles import compute_mean_levels
from airlens.schemas import POLLUTANTS
from airlens.session import checkpoint

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marker pollutants typical of each source. They initialise its profile, which ties the factor to its name.
SOURCE_MARKERS = {
    "traffic": ("co", "no", "no2"),
    "industry": ("so2", "pm2_5"),
    "farming": ("nh3",),
    "dust": ("pm10", "pm2_5"),
    "background": ("o3",),
}
_UNMARKED_WEIGHT = 0.05
# Keeps the equations solvable where a location reports fewer pollutants than there are sources.
_RIDGE = 1e-9


@dataclass(frozen=True)
class SourceModel:
    """Fitted pollutant profiles, one per source. Levels are scaled by ``units``, the mean across locations.

    ``converged`` is false if the error was still decreasing when the iteration limit was reached.
    """

    sources: tuple[str, ...]
    profiles: np.ndarray
    units: np.ndarray
    converged: bool


def fit(
    levels: DataFrame,
    markers: Mapping[str, Sequence[str]] = SOURCE_MARKERS,
    max_passes: int = 100,
    tolerance: float = 0.01,
) -> SourceModel:
    """Fit source profiles to the output of :func:`compute_mean_levels`.

    Stops early when the relative decrease in error falls below ``tolerance`` or the error is negligible.
    """
    units = np.array(
        levels.selectExpr(
            *[f"coalesce(nullif(avg({name}), 0), 1D)" for name in POLLUTANTS]
        ).first()
    )
    initial = [
        [1.0 if name in marked else _UNMARKED_WEIGHT for name in POLLUTANTS]
        for marked in markers.values()
    ]
    profiles = _normalize_rows(np.array(initial))
    previous_error = np.inf
    for _ in range(max_passes):
        products = _sum_normal_equations(levels, profiles, units)
        if products is None:
            return SourceModel(tuple(markers), profiles, units, converged=True)
        grams = products[:, :-1, :-1]
        targets = products[:, :-1, -1]
        solution = _solve_non_negative(grams, targets)
        explained = 2 * np.sum(solution * targets) - np.einsum(
            "ps,pst,pt->", solution, grams, solution
        )
        error = products[:, -1, -1].sum() - explained
        profiles = _normalize_rows(solution.T)
        if (
            error >= previous_error * (1 - tolerance)
            or error <= tolerance**3 * explained
        ):
            return SourceModel(tuple(markers), profiles, units, converged=True)
        previous_error = error
    log.warning("The source profiles had not converged after %d passes", max_passes)
    return SourceModel(tuple(markers), profiles, units, converged=False)


def apportion(levels: DataFrame, model: SourceModel) -> DataFrame:
    """Return each source's ``share`` and pollutant contributions (micrograms per cubic metre) per location.

    ``misfit`` is the norm of the residual relative to that of the location's levels. Both it and the
    shares are null for a location with no recorded pollution. ``converged`` is copied from the model.
    """
    sources = model.sources
    profiles = model.profiles
    units = model.units

    def apportion_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            observed, observed_mask = _scale_levels(batch, units)
            contributions = _solve_contributions(observed, observed_mask, profiles)
            residual_norm = np.linalg.norm(
                observed - observed_mask * (contributions @ profiles), axis=1
            )
            concentrations = (contributions[:, :, None] * profiles * units).reshape(
                -1, len(POLLUTANTS)
            )
            yield pd.DataFrame(concentrations, columns=list(POLLUTANTS)).assign(
                geo_id=np.repeat(batch["geo_id"].to_numpy(), len(sources)),
                source=np.tile(sources, len(batch)),
                share=_safe_divide(
                    contributions, contributions.sum(axis=1, keepdims=True), np.nan
                ).ravel(),
                misfit=np.repeat(
                    _safe_divide(
                        residual_norm, np.linalg.norm(observed, axis=1), np.nan
                    ),
                    len(sources),
                ),
            )

    pollutant_ddl = ", ".join(f"{name} double" for name in POLLUTANTS)
    result = levels.mapInPandas(
        apportion_batches,
        f"geo_id string, source string, share double, misfit double, {pollutant_ddl}",
    )
    return result.withColumn("converged", lit(model.converged))


def apportion_gold(gold: DataFrame) -> DataFrame:
    """Fit source profiles on the gold table and apportion each location's pollution among them."""
    levels = checkpoint(compute_mean_levels(gold))
    return apportion(levels, fit(levels))


def _sum_normal_equations(
    levels: DataFrame, profiles: np.ndarray, units: np.ndarray
) -> np.ndarray | None:
    """For each pollutant, sum the outer product of ``[contributions, level]`` over the locations that report it."""

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            observed, observed_mask = _scale_levels(batch, units)
            contributions = _solve_contributions(observed, observed_mask, profiles)
            terms = np.concatenate(
                [
                    observed_mask[:, :, None] * contributions[:, None, :],
                    observed[:, :, None],
                ],
                axis=2,
            )
            products = np.einsum("nps,npt->pst", terms, terms).ravel()
            yield pd.DataFrame({"cell": np.arange(products.size), "value": products})

    partial_sums = levels.select(*POLLUTANTS).mapInPandas(
        compute_partial_sums, "cell long, value double"
    )
    cells = sorted(partial_sums.groupBy("cell").agg(F.sum("value")).collect())
    size = len(profiles) + 1
    return (
        np.array([value for _, value in cells]).reshape(-1, size, size)
        if cells
        else None
    )


def _scale_levels(
    batch: pd.DataFrame, units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = batch[list(POLLUTANTS)].to_numpy(dtype=float) / units
    return np.nan_to_num(values), np.isfinite(values).astype(float)


def _solve_contributions(
    observed: np.ndarray, observed_mask: np.ndarray, profiles: np.ndarray
) -> np.ndarray:
    grams = np.einsum("np,sp,tp->nst", observed_mask, profiles, profiles, optimize=True)
    return _solve_non_negative(grams, observed @ profiles.T)


def _solve_non_negative(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems exactly by enumerating all active sets."""
    best_solution = np.zeros_like(targets)
    best_gain = np.zeros(len(targets))
    for is_active in product([False, True], repeat=targets.shape[1]):
        active = np.flatnonzero(is_active)
        active_grams = grams[:, active[:, None], active] + _RIDGE * np.eye(len(active))
        solution = np.zeros_like(targets)
        solution[:, active] = np.linalg.solve(active_grams, targets[:, active, None])[
            :, :, 0
        ]
        gain = np.einsum("ns,ns->n", solution, targets)
        is_better = (solution >= 0).all(axis=1) & (gain > best_gain)
        best_solution[is_better], best_gain[is_better] = (
            solution[is_better],
            gain[is_better],
        )
    return best_solution


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return _safe_divide(matrix, matrix.sum(axis=1, keepdims=True), 0.0)


def _safe_divide(
    numerator: np.ndarray, denominator: np.ndarray, fill_value: float
) -> np.ndarray:
    return np.divide(
        numerator,
        denominator,
        out=np.full(numerator.shape, fill_value),
        where=denominator > 0,
    )
