"""Numerical solver for the curve fit, run on Arrow batches of per-product summaries.

For a fixed exponent ``b``, the optimal scale of ``units = a * price^b`` is ``a = max(0, Sy) / Sn``
with ``Sy = sum(units * price^b)`` and ``Sn = sum(price^2b)``. It reduces the squared error by
``gain = a * Sy``, which leaves a search over ``b`` alone (variable projection; Golub and Pereyra,
1973). Exponents are represented as integer steps of 0.0001.

Spark pre-aggregates the sales rows into cells: narrow log-price bins, each with the power sums of
its rows' offsets from the bin centre. A Taylor series recovers ``Sy`` and ``Sn`` from these. At the
steepest exponent, the first omitted term is about 1e-15 of the sum, comparable to rounding error.
"""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

STEPS_PER_UNIT = 10_000
STEEPEST, FLATTEST = -50_000, -100

CELLS_PER_LOG_UNIT = 512
SERIES_TERMS = 6
# Cell layout: centre, SERIES_TERMS sums weighted by row count, SERIES_TERMS sums weighted by units.
_CELL_WIDTH = 1 + 2 * SERIES_TERMS
# These limits bound each task's working memory.
_GROUPS_PER_SEARCH = 512
_INTERVALS_PER_STEP = 16_384
_CELLS_PER_PASS = 32_768

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _CurveFits(NamedTuple):
    """Best-fit curves for given exponents.

    ``error`` is the squared error minus a per-group constant. It ranks exponents as ``gain`` does,
    but is summed from residuals, which preserves precision when fits are nearly identical. When
    net returns force ``a = 0``, the error is flat and cannot be used for pruning. The search
    therefore minimizes ``rank``, which in that case adds the gain a negative ``a`` would achieve.
    """

    scale: np.ndarray
    gain: np.ndarray
    error: np.ndarray
    rank: np.ndarray


class _PriceCells:
    """Price cells for a batch of groups, sorted by ascending price within each group."""

    def __init__(self, cells: pa.Array):
        values = cells.flatten().to_numpy().reshape(-1, _CELL_WIDTH).T.copy()
        self.counts = cells.value_lengths().to_numpy() // _CELL_WIDTH
        self._starts = np.cumsum(self.counts) - self.counts
        self._centres = values[0]
        row_moments = values[1 : 1 + SERIES_TERMS]
        unit_moments = values[1 + SERIES_TERMS :]
        # Normalize by each group's lowest price to avoid overflow when raising prices to a power.
        self._rises = (
            self._centres - self._centres[np.repeat(self._starts, self.counts)]
        )
        self._rows = row_moments[0]
        self._units = unit_moments[0]
        # Taylor coefficients in b for each cell's contribution to Sy and Sn, excluding the constant
        # terms (units and row count), and for the nearly cancelling difference between the two.
        powers = np.arange(1, SERIES_TERMS)[:, None]
        self._unit_terms = unit_moments[1:] / np.cumprod(powers, axis=0)
        self._norm_terms = row_moments[1:] * 2**powers / np.cumprod(powers, axis=0)
        self._net_terms = (
            2 * self._unit_terms - self._units / self._rows * self._norm_terms
        )

    def fits(self, groups: np.ndarray, steps: np.ndarray) -> _CurveFits:
        """Compute the fit for each (group, exponent) pair."""
        results = np.empty((len(_CurveFits._fields), len(groups)))
        pass_ids = np.cumsum(self.counts[groups]) // _CELLS_PER_PASS
        bounds = [*np.flatnonzero(np.diff(pass_ids, prepend=-1)), len(groups)]
        for chunk in map(slice, bounds, bounds[1:]):
            results[:, chunk] = self._one_pass(
                groups[chunk], steps[chunk] / STEPS_PER_UNIT
            )
        return _CurveFits(*results)

    def _one_pass(self, groups: np.ndarray, exponents: np.ndarray) -> _CurveFits:
        counts = self.counts[groups]
        starts = self._starts[groups]
        offsets = np.cumsum(counts) - counts
        cell_idx = np.repeat(starts - offsets, counts) + np.arange(counts.sum())
        b = np.repeat(exponents, counts)

        unit_correction = _evaluate_series(self._unit_terms, cell_idx, b)
        units = self._units[cell_idx] + unit_correction
        norms = self._rows[cell_idx] + _evaluate_series(self._norm_terms, cell_idx, b)
        basis = np.exp(b * self._rises[cell_idx])
        sy = np.add.reduceat(basis * units, offsets)
        sn = np.add.reduceat(basis**2 * norms, offsets)
        scale = np.maximum(sy, 0) / sn

        between_cells = (units - np.repeat(scale, counts) * basis * norms) ** 2
        within_cells = (
            self._units[cell_idx] * _evaluate_series(self._net_terms, cell_idx, b)
            + unit_correction**2
        )
        error = np.add.reduceat((between_cells - within_cells) / norms, offsets)
        rank = error + np.minimum(sy, 0) ** 2 / sn
        return _CurveFits(
            scale * np.exp(-exponents * self._centres[starts]), scale * sy, error, rank
        )


def _evaluate_series(
    coefficients: np.ndarray, cell_idx: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Evaluate each cell's polynomial in ``b`` (no constant term) using Horner's method."""
    total = np.zeros(len(cell_idx))
    for coefficient in coefficients[::-1]:
        total += coefficient[cell_idx]
        total *= b
    return total


def _find_best_steps(
    cells: _PriceCells, groups: np.ndarray, curvature: np.ndarray
) -> np.ndarray:
    """Find each group's minimum-error step by branch and bound, choosing the smallest on ties.

    Between two exponents ``w`` apart, the error is at most ``curvature * w^2 / 8`` below the
    smaller endpoint error. Intervals are bisected until none can contain a better step, so the
    optimum is global even when the error has several local minima.
    """
    low = np.full(len(groups), STEEPEST)
    high = np.full(len(groups), FLATTEST)
    low_loss = cells.fits(groups, low).rank
    high_loss = cells.fits(groups, high).rank
    best_steps = np.where(high_loss < low_loss, high, low)
    min_loss = np.minimum(low_loss, high_loss)
    # Depth-first traversal leaves at most one pending chunk for each of the 16 bisection levels.
    stack = [(np.arange(len(groups)), low, high, low_loss, high_loss)]
    while stack:
        group_idx, low, high, low_loss, high_loss = chunk = stack.pop()
        slack = curvature[group_idx] * ((high - low) / STEPS_PER_UNIT) ** 2 / 8
        can_improve = (high - low > 1) & (
            np.minimum(low_loss, high_loss) - slack < min_loss[group_idx]
        )
        if not can_improve.any():
            continue
        group_idx, low, high, low_loss, high_loss = (
            column[can_improve] for column in chunk
        )
        mid = (low + high) // 2
        mid_loss = cells.fits(groups[group_idx], mid).rank

        best_steps[group_idx[mid_loss < min_loss[group_idx]]] = FLATTEST
        np.minimum.at(min_loss, group_idx, mid_loss)
        is_best = mid_loss == min_loss[group_idx]
        np.minimum.at(best_steps, group_idx[is_best], mid[is_best])

        halves = (group_idx, low, mid, low_loss, mid_loss), (
            group_idx,
            mid,
            high,
            mid_loss,
            high_loss,
        )
        if 2 * len(group_idx) > _INTERVALS_PER_STEP:
            stack += halves
        else:
            stack.append(tuple(map(np.concatenate, zip(*halves))))
    # If no curve improves on a = 0, all exponents tie.
    return np.where(cells.fits(groups, best_steps).gain > 0, best_steps, STEEPEST)


def fit(cells: pa.Array, curvature: pa.Array) -> pa.Array:
    """Return each group's best-fit ``a``, ``b`` and ``error``, or zeros if it has no cells."""
    batch = _PriceCells(cells)
    curvatures = curvature.to_numpy(zero_copy_only=False)
    a, b, error = np.zeros((3, len(cells)))
    nonempty_groups = np.flatnonzero(batch.counts)
    for start in range(0, len(nonempty_groups), _GROUPS_PER_SEARCH):
        groups = nonempty_groups[start : start + _GROUPS_PER_SEARCH]
        steps = _find_best_steps(batch, groups, curvatures[groups])
        a[groups], _, error[groups], _ = batch.fits(groups, steps)
        b[groups] = steps / STEPS_PER_UNIT
    return pa.StructArray.from_arrays([a, b, error], ["a", "b", "error"])


def gains_at(cells: pa.Array, steps: pa.Array) -> pa.Array:
    """Return each group's gain at every exponent in its list of ``steps``."""
    lengths = steps.value_lengths().to_numpy()
    groups = np.repeat(np.arange(len(steps)), lengths)
    gains = _PriceCells(cells).fits(groups, steps.flatten().to_numpy()).gain
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), gains
    )


def scale_at(cells: pa.Array, step: pa.Array) -> pa.Array:
    """Return each group's optimal ``a`` for a given exponent."""
    return pa.array(
        _PriceCells(cells).fits(np.arange(len(step)), step.to_numpy()).scale
    )
