"""Least squares with an intercept for every unit and every period, on panels with gaps.

Unit intercepts are removed by taking unit means off.  Periods are few, so their intercepts stay in
the model as indicator columns, and the exact solution comes from one matrix of product sums, to
which each task adds its units.  No iteration is needed, and no unit is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint


def _without_means(batch: pa.RecordBatch, width: int, periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows (regressors, period indicators, outcome) less their unit's means, the regressors as they
    are, and where units start."""
    values = batch.column("rows").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    sizes = np.diff(batch.column("rows").offsets.to_numpy()) // width
    starts = np.cumsum(sizes) - sizes
    rows = np.hstack([values[:, 2:], values[:, :1] == np.arange(periods), values[:, 1:2]])
    return rows - np.repeat(np.add.reduceat(rows, starts) / sizes[:, None], sizes, axis=0), values[:, 2:], starts


def _summed(units: DataFrame, add, size: int) -> dict[str, np.ndarray]:
    """Sum over all units, per group, of the numbers that ``add`` makes of a batch of units of one group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            groups = np.array(batch.column("group").to_pylist())
            for group in np.unique(groups):
                part = batch.filter(pa.array(groups == group))
                sums[group] = sums.get(group, 0.0) + add(group, part)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["group", "sums"])

    parts = units.mapInArrow(run, "group string, sums array<double>").select("group", F.posexplode("sums").alias("place", "part"))
    found: dict[str, np.ndarray] = {}
    for row in parts.groupBy("group", "place").agg(F.sum("part").alias("part")).collect():
        found.setdefault(row.group, np.zeros(size))[row.place] = row.part
    return found


def _solve(products: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Coefficients, a generalised inverse, and which regressors have a unique coefficient."""
    k = len(products) - 1
    own = np.sqrt(np.diag(products)[:k])
    # A regressor that only differs between units leaves nothing but rounding errors.
    alive = own > 1e-8 * np.sqrt(np.append(squares, np.ones(k - len(squares))))
    scale = np.where(alive, 1 / np.where(alive, own, 1), 0)
    inverse = np.linalg.pinv(products[:k, :k] * np.outer(scale, scale), rcond=1e-10, hermitian=True)
    kept = inverse @ (products[:k, :k] * np.outer(scale, scale))
    unique = alive & (np.abs(kept - np.eye(k)).max(axis=0) < 1e-6)
    inverse = inverse * np.outer(scale, scale)
    return inverse @ products[:k, k], inverse, unique[: len(squares)]


def fixed_effects(panel: DataFrame, unit: str, time: str, y: str, regressors: Sequence[str], by: str | None = None, groups: Sequence[str] = ("",)) -> DataFrame:
    """Regress ``y`` on ``regressors`` with an intercept for every unit and period: (grupo, termo, coef, se, n_obs, n_unidades).

    Rows with a null in a column of the model are left out, the unit's other rows stay.  With the text
    column ``by``, each of ``groups`` is a regression of its own.  Standard errors are clustered by
    unit, with factor G / (G - 1).  A coefficient that isn't uniquely determined is null, as is its error;
    a group without rows has nulls throughout."""
    width = len(regressors) + 2
    group = F.col(by) if by else F.lit("")
    known = panel.select(group.alias("group"), F.col(unit).alias("unit"), F.col(time).alias("time"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate([y, *regressors])]).dropna()
    known = reliable_checkpoint(known)
    periods = sorted(row.time for row in known.select("time").distinct().collect())
    place = F.array_position(F.lit(periods), F.col("time")) - 1 if periods else F.lit(0)
    row = F.array(place.cast("double"), *[f"v{i}" for i in range(width - 1)])
    # A unit has a row for each period, so its rows fit in one list.
    units = reliable_checkpoint(known.groupBy("group", "unit").agg(F.flatten(F.collect_list(row)).alias("rows")))
    k, few = len(regressors) + len(periods), len(regressors)

    def products(group: str, part: pa.RecordBatch) -> np.ndarray:
        rows, plain, starts = _without_means(part, width, len(periods))
        return np.concatenate([(rows.T @ rows).ravel(), (plain**2).sum(axis=0), [len(rows), len(starts)]])

    solved = {}
    for name, sums in _summed(units, products, (k + 1) ** 2 + few + 2).items():
        solved[name] = *_solve(sums[: (k + 1) ** 2].reshape(k + 1, k + 1), sums[(k + 1) ** 2 : -2]), *sums[-2:].astype(int).tolist()

    def scores(group: str, part: pa.RecordBatch) -> np.ndarray:
        rows, _, starts = _without_means(part, width, len(periods))
        errors = rows[:, k] - rows[:, :k] @ solved[group][0]
        of_units = np.add.reduceat(rows[:, :k] * errors[:, None], starts)
        return (of_units.T @ of_units).ravel()

    spread = _summed(units, scores, k * k)
    out = []
    for name in groups:
        coefficients, inverse, unique, n_rows, n_units = solved.get(name, (np.zeros(few), None, np.zeros(few, bool), 0, 0))
        errors = np.zeros(few)
        if n_units > 1:
            errors = np.sqrt(np.diag(inverse @ spread[name].reshape(k, k) @ inverse)[:few] * n_units / (n_units - 1))
        for place, term in enumerate(regressors):
            sure = bool(unique[place])
            out.append((name, term, float(coefficients[place]) if sure else None, float(errors[place]) if sure and n_units > 1 else None, n_rows, n_units))
    return panel.sparkSession.createDataFrame(out, "grupo string, termo string, coef double, se double, n_obs bigint, n_unidades bigint")
