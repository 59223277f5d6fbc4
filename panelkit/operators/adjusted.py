"""Group-time effects adjusted for covariates by the doubly robust estimator.

In every (cohort, period) cell, a least-squares model of the outcome's change among never-treated
units and a logistic model of belonging to the cohort are fitted; the estimate is right if one of
them is.  All cells are fitted at once: each step is one aggregate of moment sums grouped by cell
over all units, and only sums and coefficients (a few numbers for each cell) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from panelkit.operators.effects import unit_cell_differences, unit_series
from panelkit.session import reliable_checkpoint

Cell = tuple
# Smallest share of a moment matrix's largest eigenvalue that still counts as information.
LEAST_INFORMATION = 1e-9


def _dot(row: Sequence[Column], weights: Sequence[Column]) -> Column:
    return sum((a * b for a, b in zip(row[1:], weights[1:])), row[0] * weights[0])


def _sums(name: str, row: Sequence[Column], weight: Column) -> list[Column]:
    return [F.sum(weight * x).alias(f"{name}{i}") for i, x in enumerate(row)]


def _products(row: Sequence[Column], weight: Column) -> list[Column]:
    return [F.sum(weight * row[i] * row[j]).alias(f"m{i}_{j}") for i in range(len(row)) for j in range(i + 1)]


def _vector(row: Row, name: str, size: int) -> np.ndarray:
    return np.array([row[f"{name}{i}"] for i in range(size)], float)


def _matrix(row: Row, size: int) -> np.ndarray:
    return np.array([[row[f"m{max(i, j)}_{min(i, j)}"] for j in range(size)] for i in range(size)], float)


def _informative(matrix: np.ndarray, scale: float | None = None) -> bool:
    sizes = np.linalg.eigvalsh(matrix)
    return sizes[0] > LEAST_INFORMATION * (scale or sizes[-1])


def _by_cell(rows: DataFrame, keys: Sequence[str], sums: Sequence[Column]) -> dict[Cell, Row]:
    return {tuple(row[key] for key in keys): row for row in rows.groupBy(*keys).agg(*sums).collect()}


def _with_numbers(rows: DataFrame, keys: Sequence[str], numbers: dict[Cell, np.ndarray], size: int) -> DataFrame:
    """Each row with its cell's numbers as columns ``c0``, ``c1``, ...; other cells are left out."""
    kinds = ", ".join([f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in keys] + [f"c{i} double" for i in range(size)])
    table = rows.sparkSession.createDataFrame([(*cell, *map(float, values)) for cell, values in numbers.items()], kinds)
    return rows.join(F.broadcast(table), list(keys))


def fit_logits(rows: DataFrame, keys: Sequence[str], row: Sequence[Column], label: Column) -> dict[Cell, tuple[np.ndarray, np.ndarray]]:
    """Coefficients and information matrix of a logistic regression in every cell.

    Newton steps for all cells together, halved where they overshoot.  Cells without a unique
    solution (dependent covariates, or covariates that tell the groups apart) are left out."""
    size = len(row)
    logit = _dot(row, [F.col(f"c{i}") for i in range(size)])
    p = 1 / (1 + F.exp(-logit))
    near = 1 / ((1 + F.exp(-F.abs(logit))) * (1 + F.exp(F.abs(logit))))
    likelihood = label * logit - F.greatest(logit, F.lit(0.0)) - F.log1p(F.exp(-F.abs(logit)))
    sums = [F.sum(likelihood).alias("likelihood"), *_sums("g", row, label - p), *_products(row, near)]
    trial = {cell: np.zeros(size) for cell in _by_cell(rows, keys, [F.count("*")])}
    from_, scales, found = {cell: (np.zeros(size), -np.inf) for cell in trial}, {}, {}
    while trial:
        measured = _by_cell(_with_numbers(rows, keys, trial, size), keys, sums)
        following = {}
        for cell, at in trial.items():
            result, (before, value) = measured[cell], from_[cell]
            if result["likelihood"] < value - 1e-9 * abs(value):
                following[cell] = (before + at) / 2
                continue
            information = _matrix(result, size)
            scales.setdefault(cell, np.linalg.eigvalsh(information)[-1])
            if not _informative(information, scales[cell]):
                continue
            step = np.linalg.solve(information, _vector(result, "g", size))
            if np.abs(step).max() < 1e-9:
                found[cell] = at, information
            else:
                from_[cell], following[cell] = (at, result["likelihood"]), at + step
        trial = following
    return found


def att_gt_adjusted(panel: DataFrame, covariates: DataFrame, columns: Sequence[str], unit: str, time: str, y: str, cohort: str,
                    by: Sequence[str] = ()) -> DataFrame:
    """Doubly robust ATT(g, t) with standard errors: (by, grupo, tempo, att, se, n_tratados, n_controles).

    Cells are those of :func:`panelkit.operators.effects.att_gt`.  ``covariates`` holds one row per
    unit; units without one, or with a null in ``columns``, are left out, and so are cells in which one of
    the two regressions has no unique solution.  Never-treated units count by their odds of belonging to
    the cohort.  The standard error is that of independent units and includes the fitting of both models."""
    by, keys = list(by), [*by, "grupo", "tempo"]
    diffs = unit_cell_differences(unit_series(panel, unit, time, y, cohort, by), unit, by).where(F.col("d").isNotNull())
    names = [f"x{i}" for i in range(1, len(columns) + 1)]
    known = covariates.select(unit, *[F.col(c).cast("double").alias(n) for c, n in zip(columns, names)]).dropna()
    rows = reliable_checkpoint(diffs.join(known, unit).select(*keys, F.col("tratado").cast("double").alias("t"), "d", *names))
    # Scaling changes no result; it makes the moment matrices comparable.
    scale = rows.agg(F.count("*"), *[f(n).alias(f"{n}{f.__name__}") for n in names for f in (F.avg, F.stddev_pop)]).first()
    row = [F.lit(1.0), *[(F.col(n) - (scale[f"{n}avg"] or 0.0)) / (scale[f"{n}stddev_pop"] or 1.0) for n in names]]
    size, treated, control = len(row), F.col("t"), 1 - F.col("t")

    outcome = {}
    for cell, sums in _by_cell(rows, keys, [*_products(row, control), *_sums("v", row, control * F.col("d"))]).items():
        moments = _matrix(sums, size)
        if _informative(moments):
            outcome[cell] = np.linalg.solve(moments, _vector(sums, "v", size)), moments
    logits = fit_logits(rows, keys, row, treated)
    fitted = {cell: np.concatenate([outcome[cell][0], logits[cell][0]]) for cell in outcome.keys() & logits.keys()}

    def numbers(start: int) -> list[Column]:
        return [F.col(f"c{i}") for i in range(start, start + size)]

    rest, odds = F.col("d") - _dot(row, numbers(0)), control * F.exp(_dot(row, numbers(size)))
    sums = [F.sum(treated).alias("n1"), F.sum(control).alias("n0"), F.sum(treated * rest).alias("r1"), F.sum(odds).alias("w"), F.sum(odds * rest).alias("wr"),
            *_sums("a", row, treated), *_sums("b", row, odds), *_sums("e", row, odds * rest)]
    results, further = {}, {}
    for cell, s in _by_cell(_with_numbers(rows, keys, fitted, 2 * size), keys, sums).items():
        mean1, mean0 = s["r1"] / s["n1"], s["wr"] / s["w"]
        results[cell] = mean1 - mean0, int(s["n1"]), int(s["n0"])
        of_outcome = np.linalg.solve(outcome[cell][1], _vector(s, "a", size) / s["n1"] - _vector(s, "b", size) / s["w"])
        of_logit = np.linalg.solve(logits[cell][1], (_vector(s, "e", size) - mean0 * _vector(s, "b", size)) / s["w"])
        further[cell] = np.concatenate([fitted[cell], of_outcome, of_logit, [mean1, mean0, s["n1"], s["w"]]])
    # A unit's influence: on the two means, and through the coefficients of both models.
    mean1, mean0, n1, w = (F.col(f"c{4 * size + i}") for i in range(4))
    p = 1 / (1 + F.exp(-_dot(row, numbers(size))))
    influence = (treated * (rest - mean1) / n1 - odds * (rest - mean0) / w - control * rest * _dot(row, numbers(2 * size))
                 - (treated - p) * _dot(row, numbers(3 * size)))
    spread = _by_cell(_with_numbers(rows, keys, further, 4 * size + 4), keys, [F.sum(influence * influence).alias("s")])
    kinds = ", ".join([*[f"`{key}` {rows.schema[key].dataType.simpleString()}" for key in by], "grupo int, tempo int, att double, se double, n_tratados bigint, n_controles bigint"])
    return panel.sparkSession.createDataFrame([(*cell, float(att), float(np.sqrt(spread[cell]["s"])), a, b) for cell, (att, a, b) in sorted(results.items())], kinds)
