"""Greedy one-to-one matching without replacement on Mahalanobis distance, exact and
distributed.

Greedy matching lets treated units choose in a fixed order, each taking its nearest
control not yet taken.  With one shared priority order this is exactly the outcome of
treated-proposing deferred acceptance in which every control keeps its highest-priority
proposer, and deferred acceptance runs as DataFrame rounds.  The result does not depend on
how many units propose at once, so each round handles all free units in parallel.

Units with equal covariates (twins) share one list of nearest controls, and the r-th free
twin proposes to the r-th open control of that list, so a crowd of twins needs no round of
its own for each of them.

The lists come from an exact k-nearest-neighbour search in whitened covariate space
(Mahalanobis distance = Euclidean distance after whitening) over distinct points, using grid
cells of growing side.  A list that runs out is replaced by a longer one, from which controls
held by units of higher priority are left out, so truncation never changes a match.
Caliper matching restricts candidates to boxes around each point; the grid is then aligned
with the box.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import LoopTable, reliable_checkpoint

# Free twins that may propose in one round, and open controls each of them looks at.
TWINS_PER_ROUND = 1024
LOOK_AHEAD = 16


# ---- covariance and whitening ------------------------------------------------------------

def arm_covariances(units: DataFrame, cols: Sequence[str], arm: str = "__arm") -> dict[int, tuple[int, np.ndarray]]:
    """Per arm: unit count and sample covariance matrix of ``cols`` (divisor n - 1), from
    one aggregate (two rows of pair statistics reach the driver, never unit rows)."""
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.covar_samp(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]
    out = {}
    for row in units.groupBy(arm).agg(*aggs).collect():
        m = np.zeros((len(cols), len(cols)))
        for i, j in pairs:
            v = row[f"c{i}_{j}"]
            m[i, j] = m[j, i] = float("nan") if v is None else v
        out[int(row[arm])] = (int(row["n"]), m)
    return out


def pooled_precision(covs: dict[int, tuple[int, np.ndarray]]) -> np.ndarray | None:
    """Inverse of the pooled within-arm covariance ((n1-1) C1 + (n0-1) C0) / (n1+n0-2), or
    its Moore-Penrose pseudo-inverse when singular; None when an arm has < 2 units."""
    if 0 not in covs or 1 not in covs or covs[0][0] < 2 or covs[1][0] < 2:
        return None
    (n0, c0), (n1, c1) = covs[0], covs[1]
    s = ((n1 - 1) * c1 + (n0 - 1) * c0) / (n1 + n0 - 2)
    if np.linalg.matrix_rank(s) < s.shape[0]:
        return np.linalg.pinv(s)
    return np.linalg.inv(s)


def whitening(precision: np.ndarray) -> np.ndarray:
    """W with W W' = P, so (a - b)' P (a - b) = |W'(a - b)|^2."""
    vals, vecs = np.linalg.eigh((precision + precision.T) / 2)
    vals = np.clip(vals, 0.0, None)
    return vecs * np.sqrt(vals)


def whiten(df: DataFrame, cols: Sequence[str], w: np.ndarray, prefix: str = "__z") -> DataFrame:
    exprs = {}
    for k in range(w.shape[1]):
        e = None
        for j, c in enumerate(cols):
            term = F.col(c).cast("double") * F.lit(float(w[j, k]))
            e = term if e is None else e + term
        exprs[f"{prefix}{k}"] = e
    return df.withColumns(exprs)


def _distance(dim: int, a: str = "t", b: str = "c") -> Column:
    s = None
    for k in range(dim):
        d = (F.col(f"{a}__z{k}") - F.col(f"{b}__z{k}")) ** 2
        s = d if s is None else s + d
    return F.sqrt(s)


# ---- candidate lists ---------------------------------------------------------------------

def _offsets(dim: int, axes: Sequence[int] | None = None) -> Column:
    axes = list(range(dim)) if axes is None else list(axes)
    combos = itertools.product(*[(-1, 0, 1) if k in axes else (0,) for k in range(dim)])
    return F.array(*[F.array(*[F.lit(v) for v in combo]) for combo in combos])


def _grid_cells(df: DataFrame, prefix: str, zc: Sequence[str], side: float) -> DataFrame:
    return df.withColumn("__cell", F.array(*[F.floor(F.col(f"{prefix}{c}") / F.lit(side)).cast("long") for c in zc]))


def knn_lists(treated: DataFrame, controls: DataFrame, dim: int, k: int, stratum: str = "__s",
              growth: float = 2.0) -> DataFrame:
    """Exact ``k`` nearest controls of every treated unit within its stratum, by
    (distance, control id), in whitened space (columns ``__z0..``).

    Returns (tid, j, cid, dist, exhaustive): ``j`` is the 1-based preference rank and
    ``exhaustive`` says the list holds every control of the stratum.  Grid cells of side h
    give exact lists for units whose k-th distance is below h; the rest retry with a larger
    side, and at a side beyond the data's extent every control is a candidate."""
    spark = treated.sparkSession
    zc = [f"__z{i}" for i in range(dim)]
    ext = controls.agg(*[F.min(c).alias(f"lo{c}") for c in zc], *[F.max(c).alias(f"hi{c}") for c in zc],
                       F.count(F.lit(1)).alias("n")).collect()[0]
    n_c = ext["n"]
    tx = treated.agg(*[F.min(c).alias(f"lo{c}") for c in zc], *[F.max(c).alias(f"hi{c}") for c in zc]).collect()[0]
    if n_c == 0 or tx[f"lo{zc[0]}"] is None:
        tid, cid = (df.schema[c].dataType.simpleString() for df, c in ((treated, "tid"), (controls, "cid")))
        return spark.createDataFrame([], f"tid {tid}, j int, cid {cid}, dist double, exhaustive boolean")
    span = max(max(ext[f"hi{c}"], tx[f"hi{c}"]) - min(ext[f"lo{c}"], tx[f"lo{c}"]) for c in zc) or 1.0
    side = max(span * min(1.0, (4.0 * k / n_c) ** (1.0 / dim)) / 3.0, 1e-9)
    sizes = controls.groupBy(stratum).agg(F.count(F.lit(1)).alias("__nstr"))
    pending = treated.select("tid", stratum, *zc)
    done_parts = []
    while True:
        last = side > span
        tq = _grid_cells(pending.select("tid", stratum, *[F.col(c).alias(f"t{c}") for c in zc]), "t", zc, side).withColumn(
            "__cell", F.explode(F.transform(_offsets(dim), lambda o: F.zip_with(F.col("__cell"), o, lambda a, b: a + b))))
        cq = _grid_cells(controls.select(F.col("cid"), stratum, *[F.col(c).alias(f"c{c}") for c in zc]), "c", zc, side)
        cand = tq.join(cq, [stratum, "__cell"]).select("tid", stratum, "cid", _distance(dim).alias("dist"))
        w = Window.partitionBy("tid").orderBy("dist", "cid")
        ranked = cand.withColumn("j", F.row_number().over(w)).withColumn(
            "__total", F.count(F.lit(1)).over(Window.partitionBy("tid")))
        top = ranked.where(F.col("j") <= k).join(sizes, stratum)
        per = top.groupBy("tid").agg(F.max("dist").alias("__kth"), F.count(F.lit(1)).alias("__kept"),
                                     F.max("__total").alias("__total"), F.max("__nstr").alias("__nstr"))
        exhaustive = F.col("__total") == F.col("__nstr")
        ok = F.lit(last) | ((F.col("__kept") == k) & (F.col("__kth") < F.lit(side))) | exhaustive
        settled = per.where(ok).select("tid", (exhaustive & (F.col("__kept") == F.col("__total"))).alias("exhaustive"))
        part = reliable_checkpoint(top.join(settled, "tid").select(
            "tid", F.col("j").cast("int").alias("j"), "cid", "dist", "exhaustive"))
        done_parts.append(part)
        pending = reliable_checkpoint(pending.join(part.select("tid").distinct(), "tid", "left_anti"))
        if last or pending.isEmpty():
            break
        side *= growth
    out = done_parts[0]
    for p in done_parts[1:]:
        out = out.unionByName(p)
    return out


def nearest_controls(points: DataFrame, controls: DataFrame, dim: int, k: int, stratum: str = "__s",
                     max_distance: float | None = None) -> DataFrame:
    """Like :func:`knn_lists`, for controls that may share their covariates: the search runs
    over distinct points, and at most ``k`` controls of each enter a list.  With
    ``max_distance`` only controls that near are listed."""
    zc = [f"__z{i}" for i in range(dim)]
    places = Window.partitionBy(stratum, *zc).orderBy("cid")
    first = controls.withColumn("__place", F.row_number().over(places)).where(F.col("__place") <= k)
    first = reliable_checkpoint(first.withColumn("__point", F.min("cid").over(Window.partitionBy(stratum, *zc))))
    lists = knn_lists(points, first.where(F.col("__place") == 1), dim, k, stratum)
    found = lists.withColumnRenamed("cid", "__point").join(first.select("__point", "cid", stratum), "__point")
    nearest = Window.partitionBy("tid").orderBy("dist", "cid")
    found = found.withColumn("j", F.row_number().over(nearest)).where(F.col("j") <= k)
    sizes = controls.groupBy(stratum).agg(F.count(F.lit(1)).alias("__all"))
    whole = Window.partitionBy("tid")
    complete = F.count(F.lit(1)).over(whole) == F.col("__all")
    if max_distance is not None:
        complete = complete | (F.max("dist").over(whole) > max_distance)
    found = found.join(sizes, stratum).withColumn("exhaustive", complete)
    if max_distance is not None:
        found = found.where(F.col("dist") <= max_distance)
    return found.select("tid", "j", "cid", "dist", "exhaustive")


def box_lists(treated: DataFrame, controls: DataFrame, dim: int, box_cols: Sequence[str], widths: Sequence[float],
              k: int, stratum: str = "__s") -> DataFrame:
    """The ``k`` nearest controls of the stratum inside the caliper box |x_t - x_c| <= width on every
    box column (a zero width allows only equal values), ranked by (distance, control id).

    Cells of side ``width`` per box column make every allowed control fall within one cell
    on each axis, so one equi-join on the cell finds them.  Tasks drop all but the nearest before
    anything is shuffled or kept; ``exhaustive`` says that a list holds every allowed control."""
    zc = [f"__z{i}" for i in range(dim)]
    cell = F.array(*[
        (F.floor(F.col(c) / F.lit(wd)) if wd > 0 else F.col(c)).cast("double") for c, wd in zip(box_cols, widths)])
    axes = [i for i, wd in enumerate(widths) if wd > 0]
    tq = treated.select("tid", stratum, *[F.col(c).alias(f"t{c}") for c in zc],
                        *[F.col(c).alias(f"tb_{i}") for i, c in enumerate(box_cols)], cell.alias("__cell"))
    tq = tq.withColumn("__cell", F.explode(F.transform(
        _offsets(len(box_cols), axes), lambda o: F.zip_with(F.col("__cell"), o, lambda a, b: a + b.cast("double")))))
    cq = controls.select("cid", stratum, *[F.col(c).alias(f"c{c}") for c in zc],
                         *[F.col(c).alias(f"cb_{i}") for i, c in enumerate(box_cols)], cell.alias("__cell"))
    inside = None
    for i, wd in enumerate(widths):
        cond = F.abs(F.col(f"tb_{i}") - F.col(f"cb_{i}")) <= F.lit(wd)
        inside = cond if inside is None else inside & cond
    cand = tq.join(cq, [stratum, "__cell"]).where(inside).select("tid", "cid", _distance(dim).alias("dist"))
    w = Window.partitionBy("tid").orderBy("dist", "cid")
    # One more than wanted tells whether the list goes on.
    near = cand.withColumn("j", F.row_number().over(w).cast("int")).where(F.col("j") <= k + 1)
    near = near.withColumn("exhaustive", F.max("j").over(Window.partitionBy("tid")) <= k)
    return near.where(F.col("j") <= k).select("tid", "j", "cid", "dist", "exhaustive")


# ---- deferred acceptance -----------------------------------------------------------------

def deferred_acceptance(prefs: DataFrame, units: DataFrame, extend=None) -> DataFrame:
    """Treated-proposing deferred acceptance with one priority order over treated units.

    ``units`` holds (tid, point): smaller ``tid`` chooses first, and twins share a ``point``.
    ``prefs`` holds each point's list (point, j, cid, dist, exhaustive).
    ``extend(points, taken) -> prefs`` returns longer lists for points whose incomplete lists
    ran out, without the controls in ``taken``.  Returns (tid, cid, dist) of the final matches,
    which equal sequential greedy choice in ascending ``tid``."""
    spark = units.sparkSession
    lists, rounds = LoopTable(spark), LoopTable(spark)
    prefs = lists.write(prefs)
    state = rounds.write(units.select(
        "tid", "point", F.lit(None).cast("bigint").alias("cid"), F.lit(None).cast("double").alias("dist"),
        F.lit(False).alias("out"), F.lit(False).alias("unmatched")))
    while True:
        # ``out``: the list is used up.  ``unmatched``: it was complete, so nothing is left.
        free = state.where("cid is null and not out").select("tid", "point")
        holds = state.where("cid is not null").select("cid", F.col("tid").alias("holder"))
        leads = free.groupBy("point").agg(F.min("tid").alias("lead"))
        # What is held by units before the first free twin is lost to all its twins.
        listed = prefs.join(leads, "point").join(holds, "cid", "left").where("holder is null or holder > lead")
        listed = listed.withColumn("place", F.row_number().over(Window.partitionBy("point").orderBy("j")))
        # Twins before a unit get better controls than it does, so it starts at its own place.
        turns = free.withColumn("turn", F.row_number().over(Window.partitionBy("point").orderBy("tid")))
        turns = turns.where(F.col("turn") <= TWINS_PER_ROUND)
        looks = turns.withColumn("place", F.explode(F.sequence("turn", F.col("turn") + LOOK_AHEAD - 1)))
        asked = looks.join(listed.select("point", "place", "cid", "dist", "holder"), ["point", "place"])
        asked = asked.where("holder is null or holder > tid").groupBy("tid").agg(F.min(F.struct("place", "cid", "dist")).alias("ask"))
        won = asked.groupBy(F.col("ask.cid").alias("new_cid")).agg(F.min(F.struct("tid", "ask.dist")).alias("by"))
        won = won.select("new_cid", F.col("by.tid").alias("tid"), F.col("by.dist").alias("new_dist"))
        complete = prefs.groupBy("point").agg(F.max("exhaustive").alias("complete"))
        supply = leads.join(listed.groupBy("point").agg(F.count(F.lit(1)).alias("supply")), "point", "left").join(complete, "point", "left")
        supply = supply.select("point", F.coalesce("supply", F.lit(0)).alias("supply"), F.coalesce("complete", F.lit(True)).alias("complete"))

        seen = state.join(won, "tid", "left").join(turns.select("tid", "turn"), "tid", "left").join(supply, "point", "left")
        seen = seen.join(won.select(F.col("new_cid").alias("cid"), F.lit(True).alias("displaced")), "cid", "left")
        waiting = F.col("cid").isNull() & ~F.col("out")
        # Twins beyond this round's turns wait, unless the list can't reach them either.
        short = waiting & (F.coalesce("turn", F.lit(TWINS_PER_ROUND + 1)) > F.col("supply"))
        kept = F.col("displaced").isNull()
        state = rounds.write(seen.select(
            "tid", "point",
            F.coalesce("new_cid", F.when(kept, F.col("cid"))).alias("cid"),
            F.coalesce("new_dist", F.when(kept, F.col("dist"))).alias("dist"),
            (F.col("out") | short).alias("out"),
            (F.col("unmatched") | (short & F.col("complete"))).alias("unmatched")))
        if not state.where("cid is null and not out").isEmpty():
            continue
        spent = state.where("out and not unmatched").select("point").distinct()
        if extend is None or spent.isEmpty():
            return state.where("cid is not null").select("tid", "cid", "dist")
        first = state.join(spent, "point", "left_semi").agg(F.min("tid")).first()[0]
        taken = state.where(F.col("cid").isNotNull() & (F.col("tid") < first)).select("cid")
        longer = reliable_checkpoint(extend(spent, taken))
        prefs = lists.write(prefs.join(spent, "point", "left_anti").unionByName(longer.select(*prefs.columns)))
        state = rounds.write(state.withColumn("out", F.col("unmatched")))
