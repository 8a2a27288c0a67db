"""Entropy balancing (Hainmueller, 2012): the rates nearest to a prior that meet token targets.

Minimising the size-weighted relative entropy to the prior, under linear constraints and a cap,
gives every document the rate `min(cap, prior * exp(tilt))`. Its tilt is the sum of one multiplier
for each constraint that counts it. The multipliers minimise a convex dual, by Newton's method.
Each iteration is one aggregation on the cluster, which returns three sums per cell, that is, per
combination of the constrained columns.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, greatest, least, lit, log, when

from ridetally.llm.groups import collect_groups

_TOLERANCE = 1e-8
_MAX_PASSES = 100


def tilted_sampling_rate(max_rate: float) -> Column:
    """The rate of a row with a `prior` and a `tilt`."""
    return least(col("prior") * exp("tilt"), lit(float(max_rate)))


def solve_tilts(
    strata: DataFrame,
    cells: Sequence[str],
    counted: Sequence[tuple[int, int]],
    targets: np.ndarray,
    max_rate: float,
) -> DataFrame:
    """The `tilt` of each `cell`. Raises ValueError if the targets cannot all be met.

    `strata` has the total `size` for each `cell` and `prior`. `counted` pairs places in `cells`
    with the places in `targets` towards which they count.
    """
    cell, constraint = np.array(counted, np.int64).reshape(-1, 2).T

    def to_cells(values: np.ndarray) -> np.ndarray:
        return np.bincount(cell, values[constraint], len(cells))

    def to_constraints(values: np.ndarray) -> np.ndarray:
        return np.bincount(constraint, values[cell], len(targets))

    shut_out = np.where(to_cells(targets == 0) > 0, -np.inf, 0.0)
    accepted = np.zeros(len(targets))
    step = np.zeros(len(targets))
    lowest = np.inf
    for _ in range(_MAX_PASSES):
        multipliers = accepted + step
        table = {
            "cell": pa.array(cells, pa.string()),
            "tilt": to_cells(multipliers) + shut_out,
        }
        tilts = strata.sparkSession.createDataFrame(pa.table(table))
        potential, taken, curvature = _compute_dual_terms(
            strata, tilts, cells, max_rate
        )
        dual = potential.sum() - multipliers @ targets
        gradient = to_constraints(taken) - targets
        if np.all(np.abs(gradient) <= _TOLERANCE * targets):
            return tilts
        if dual > lowest + 1e-12 * targets.sum():
            step = step / 2
            continue
        # The damping keeps steps finite where rates are capped or constraints depend on each other.
        # It vanishes with the gradient, so the last steps are pure Newton steps.
        damping = np.abs(gradient) + 1e-10 * (targets + 1)
        step = _solve_conjugate_gradient(
            lambda change: to_constraints(curvature * to_cells(change))
            + damping * change,
            to_constraints(curvature) + damping,
            -gradient,
        )
        accepted, lowest = multipliers, dual
    raise ValueError(
        "the targets contradict each other or need more copies than are allowed"
    )


def _compute_dual_terms(
    strata: DataFrame, tilts: DataFrame, cells: Sequence[str], max_rate: float
) -> np.ndarray:
    """Each cell's term of the dual, and its first and second derivative by the tilt."""
    rate = tilted_sampling_rate(max_rate)
    size = col("size")
    beyond_cap = greatest(col("tilt") + log(col("prior") / max_rate), lit(0.0))
    terms = rate * (1 + beyond_cap), rate, when(beyond_cap > 0, 0.0).otherwise(rate)
    by_cell = strata.join(broadcast(tilts), "cell").groupBy("cell")
    rows = collect_groups(by_cell.agg(*[F.sum(size * term) for term in terms]), "cell")
    sums = {row[0]: row[1:] for row in rows}
    return np.array([sums[cell] for cell in cells]).reshape(-1, 3).T


def _solve_conjugate_gradient(
    multiply: Callable[[np.ndarray], np.ndarray],
    diagonal: np.ndarray,
    wanted: np.ndarray,
) -> np.ndarray:
    """Solve a positive definite system without forming its matrix."""
    solution = np.zeros_like(wanted)
    residual = wanted
    direction = wanted / diagonal
    error = first_error = residual @ direction
    for _ in range(2 * len(wanted)):
        image = multiply(direction)
        length = error / (direction @ image)
        solution = solution + length * direction
        residual = residual - length * image
        before = error
        error = residual @ (residual / diagonal)
        if error <= 1e-20 * first_error:
            break
        direction = residual / diagonal + error / before * direction
    return solution
