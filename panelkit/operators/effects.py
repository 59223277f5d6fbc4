"""Difference-in-differences estimators over long panels (one row per unit and period).

* :func:`att_gt` — group-time average effects with never-treated controls and no
  covariates: ATT(g, t) = mean(y_t - y_b | cohort g) - mean(y_t - y_b | never treated),
  base b = g - 1 for t >= g and t - 1 before adoption.
* :func:`event_study` — cohort-size-weighted means of ATT(g, t) by t - g.
* :func:`twfe` — two-way fixed-effects coefficient by double demeaning of a balanced
  panel, with unit-clustered standard errors.
* :func:`event_study_bands` — the event study with standard errors and a joint band.
* :func:`att_bootstrap` — multiplier-bootstrap standard errors and simultaneous bands.

Each unit's series is gathered into one sorted array (bounded by the number of periods),
and the (cohort, period) cells come from the data as small arrays, so no step
cross-joins units with cells or brings unit rows to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint

Z_95 = 1.959963984540054


def _group_meta(panel: DataFrame, by: Sequence[str], time: str, cohort: str) -> DataFrame:
    """Per by-group: sorted periods and sorted adoption cohorts (> 0)."""
    return panel.groupBy(*by).agg(
        F.sort_array(F.collect_set(time)).alias("__years"),
        F.sort_array(F.collect_set(F.when(F.col(cohort) > 0, F.col(cohort)))).alias("__cohorts"),
    )


def _with_meta(units: DataFrame, panel: DataFrame, by: Sequence[str], time: str, cohort: str) -> DataFrame:
    meta = _group_meta(panel, by, time, cohort)
    if not by:
        row = meta.select(F.struct("__years", "__cohorts")).scalar()
        return units.withColumns({"__years": row.getField("__years"), "__cohorts": row.getField("__cohorts")})
    return units.join(meta, list(by), "inner")


def unit_series(panel: DataFrame, unit: str, time: str, y: str, cohort: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, unit): its cohort and its outcome series sorted by period, kept only
    when the unit has exactly one row in every period of its group."""
    by = list(by)
    units = panel.groupBy(*by, unit).agg(
        F.sort_array(F.collect_list(F.struct(F.col(time).alias("t"), F.col(y).cast("double").alias("y")))).alias("__ys"),
        F.max(cohort).alias("__g"),
        F.count_distinct(cohort).alias("__ng"),
    )
    units = _with_meta(units, panel, by, time, cohort)
    complete = (F.size("__ys") == F.size("__years")) & (
        F.transform("__ys", lambda s: s["t"]) == F.col("__years")) & (F.col("__ng") == 1)
    return units.where(complete)


def _cells(years: Column, cohorts: Column) -> Column:
    """Array of (g, t, b) for every cohort g and period t after the first whose base b is a
    period of the panel: b = g - 1 when t >= g, else t - 1."""
    first = F.element_at(years, 1)
    later = F.filter(years, lambda t: t != first)
    per_g = F.transform(cohorts, lambda g: F.transform(later, lambda t: F.struct(
        g.alias("g"), t.alias("t"), F.when(t >= g, g - 1).otherwise(t - 1).alias("b"))))
    return F.filter(F.flatten(per_g), lambda c: F.array_contains(years, c["b"]))


def unit_cell_differences(series: DataFrame, unit: str, by: Sequence[str] = ()) -> DataFrame:
    """(by, unit, g, t, treated, d = y_t - y_b) for every cell a unit takes part in: its
    own cohort's cells when treated, every cell when never treated."""
    cells = _cells(F.col("__years"), F.col("__cohorts"))
    mine = F.when(F.col("__g") > 0, F.filter(cells, lambda c: c["g"] == F.col("__g"))).when(F.col("__g") == 0, cells)
    exploded = series.select(*by, unit, "__g", "__years", "__ys", F.explode(mine).alias("c"))

    def y_at(period):
        return F.element_at(F.col("__ys"), F.array_position(F.col("__years"), period).cast("int"))["y"]

    return exploded.select(
        *by, unit, F.col("c.g").alias("grupo"), F.col("c.t").alias("tempo"),
        (F.col("__g") > 0).alias("tratado"), (y_at(F.col("c.t")) - y_at(F.col("c.b"))).alias("d"),
    )


def att_gt(panel: DataFrame, unit: str, time: str, y: str, cohort: str, by: Sequence[str] = (),
           with_variance: bool = False) -> DataFrame:
    """ATT(g, t) per (by, g, t) with treated and control counts; cells where either group
    is empty are omitted.  ``with_variance`` adds the population variances of d."""
    by = list(by)
    diffs = unit_cell_differences(unit_series(panel, unit, time, y, cohort, by), unit, by).where(F.col("d").isNotNull())
    treated, control = F.col("tratado"), ~F.col("tratado")
    aggs = [
        F.avg(F.when(treated, F.col("d"))).alias("m1"), F.avg(F.when(control, F.col("d"))).alias("m0"),
        F.count_if(treated).alias("n_tratados"), F.count_if(control).alias("n_controles"),
    ]
    if with_variance:
        aggs += [F.var_pop(F.when(treated, F.col("d"))).alias("v1"), F.var_pop(F.when(control, F.col("d"))).alias("v0")]
    cells = diffs.groupBy(*by, "grupo", "tempo").agg(*aggs).where((F.col("n_tratados") > 0) & (F.col("n_controles") > 0))
    out = cells.withColumn("att", F.col("m1") - F.col("m0"))
    cols = [*by, F.col("grupo").cast("int").alias("grupo"), F.col("tempo").cast("int").alias("tempo"), "att",
            F.col("n_tratados").cast("long").alias("n_tratados"), F.col("n_controles").cast("long").alias("n_controles")]
    if with_variance:
        cols += ["m1", "m0", "v1", "v0"]
    return out.select(*cols)


def att_summary(cells: DataFrame, by: Sequence[str] = (), z: float = Z_95) -> DataFrame:
    """Analytic standard error sqrt(v1/n1 + v0/n0) and pointwise intervals per cell."""
    se = F.sqrt(F.col("v1") / F.col("n_tratados") + F.col("v0") / F.col("n_controles"))
    return cells.select(*by, "grupo", "tempo", "att", se.alias("se")).select(
        *by, "grupo", "tempo", "att", "se",
        (F.col("att") - F.lit(z) * F.col("se")).alias("ci_inferior"),
        (F.col("att") + F.lit(z) * F.col("se")).alias("ci_superior"),
    )


def att_event_series(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Cells marked by event time t - g and a post-adoption flag."""
    return cells.select(
        *by, "grupo", "tempo", (F.col("tempo") - F.col("grupo")).cast("int").alias("evento"),
        F.when(F.col("tempo") >= F.col("grupo"), F.lit(1)).otherwise(F.lit(0)).cast("int").alias("pos"), "att",
    )


def event_study(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per event time: ATT(g, t) averaged over cells weighted by their treated counts."""
    e = (F.col("tempo") - F.col("grupo")).cast("int")
    return cells.groupBy(*by, e.alias("evento")).agg(
        (F.sum(F.col("att") * F.col("n_tratados")) / F.sum("n_tratados")).alias("att"),
        F.count(F.lit(1)).alias("n_celulas"),
    )


def joint_critical_value(correlation: np.ndarray, alpha: float = 0.05, draws: int = 1_000_000, seed: int = 20210101) -> float:
    """What the largest of the |Z| exceeds with probability ``alpha``, for standard normal Z with this
    correlation; simulated, with an error of about 0.002 at the default number of draws."""
    sizes, directions = np.linalg.eigh(correlation)
    root = (directions * np.sqrt(np.clip(sizes, 0, None))).T
    random = np.random.default_rng(seed)
    part = 100_000
    largest = [np.abs(random.standard_normal((min(part, draws - start), len(root))) @ root).max(axis=1) for start in range(0, draws, part)]
    return float(np.quantile(np.concatenate(largest), 1 - alpha))


def event_study_bands(panel: DataFrame, unit: str, time: str, y: str, cohort: str, alpha: float = 0.05) -> DataFrame:
    """:func:`event_study` with standard errors and a band that holds for all event times at once.

    A unit's influence on an event time is the mean of its influences on the cells, weighted by their
    treated counts.  The products of influences, summed over all units, are the covariances of the
    event times; only those reach the driver.  Without any spread the critical value is null."""
    panel = reliable_checkpoint(panel.select(unit, time, cohort, y))
    diffs = reliable_checkpoint(unit_cell_differences(unit_series(panel, unit, time, y, cohort), unit).where(F.col("d").isNotNull()))
    treated = F.col("tratado")
    cells = diffs.groupBy("grupo", "tempo").agg(
        F.avg(F.when(treated, F.col("d"))).alias("m1"), F.avg(F.when(~treated, F.col("d"))).alias("m0"),
        F.count_if(treated).alias("n1"), F.count_if(~treated).alias("n0")).where("n1 > 0 and n0 > 0")
    cells = cells.withColumn("evento", (F.col("tempo") - F.col("grupo")).cast("int"))
    events = cells.groupBy("evento").agg(F.sum("n1").alias("n"), (F.sum((F.col("m1") - F.col("m0")) * F.col("n1")) / F.sum("n1")).alias("att"))
    weighted = F.broadcast(cells.join(events.select("evento", "n"), "evento"))
    share = F.when(treated, (F.col("d") - F.col("m1")) / F.col("n1")).otherwise((F.col("m0") - F.col("d")) / F.col("n0")) * F.col("n1") / F.col("n")
    influence = diffs.join(weighted, ["grupo", "tempo"]).groupBy(unit, "evento").agg(F.sum(share).alias("share"))
    of_units = influence.groupBy(unit).agg(F.collect_list(F.struct("evento", "share")).alias("all")).select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b"))
    products = of_units.groupBy(F.col("a.evento").alias("a"), F.col("b.evento").alias("b")).agg(F.sum(F.col("a.share") * F.col("b.share")).alias("s")).collect()

    att = {row.evento: row.att for row in events.collect()}
    place = {event: k for k, event in enumerate(sorted(att))}
    covariance = np.zeros((len(att), len(att)))
    for row in products:
        covariance[place[row.a], place[row.b]] = row.s
    se = np.sqrt(np.diag(covariance))
    spread = se > 1e-12
    se = np.where(spread, se, 0.0)
    critical = joint_critical_value(covariance[np.ix_(spread, spread)] / np.outer(se[spread], se[spread]), alpha) if spread.any() else None
    rows = [(event, att[event], float(se[k]), critical, att[event] - (critical or 0.0) * float(se[k]), att[event] + (critical or 0.0) * float(se[k])) for event, k in place.items()]
    return panel.sparkSession.createDataFrame(rows, "evento int, att double, se double, critico double, banda_inferior double, banda_superior double")


def twfe(panel: DataFrame, unit: str, time: str, y: str, treat: Column, cohort: str, by: Sequence[str] = (),
         tolerance: float = 1e-10) -> DataFrame:
    """Coefficient of ``treat`` in y ~ treat + unit effects + period effects on the units
    observed in every period, by double demeaning (exact for a balanced panel), with a
    unit-clustered standard error (small-sample factor G / (G - 1)).  A treatment with no
    variation left after removing the effects gives a null coefficient."""
    by = list(by)
    # The estimate reads the panel several times; one written copy of the columns it needs
    # (units x periods rows) keeps the upstream plan from running again for each read.
    base = reliable_checkpoint(panel.select(
        *by, unit, time, cohort, F.col(y).cast("double").alias("__y"), treat.cast("double").alias("__d")))
    keep = unit_series(base, unit, time, "__y", cohort, by).select(*by, unit)
    df = base.join(keep, [*by, unit], "left_semi").select(*by, unit, time, "__y", "__d")
    key = by if by else ["__all"]
    if not by:
        df = df.withColumn("__all", F.lit(1))
    um = df.groupBy(*key, unit).agg(F.avg("__y").alias("__yu"), F.avg("__d").alias("__du"))
    tm = df.groupBy(*key, time).agg(F.avg("__y").alias("__yt"), F.avg("__d").alias("__dt"))
    gm = df.groupBy(*key).agg(F.avg("__y").alias("__yg"), F.avg("__d").alias("__dg"))
    dm = df.join(um, [*key, unit]).join(tm, [*key, time]).join(gm, key).select(
        *key, unit,
        (F.col("__y") - F.col("__yu") - F.col("__yt") + F.col("__yg")).alias("__ry"),
        (F.col("__d") - F.col("__du") - F.col("__dt") + F.col("__dg")).alias("__rd"),
    )
    sums = dm.groupBy(*key).agg(
        F.sum(F.col("__rd") * F.col("__ry")).alias("__sxy"), F.sum(F.col("__rd") * F.col("__rd")).alias("__sxx"),
        F.count(F.lit(1)).alias("n_obs"), F.count_distinct(unit).alias("n_unidades"),
    ).withColumn("coef", F.when(F.col("__sxx") > F.lit(tolerance) * F.col("n_obs"), F.col("__sxy") / F.col("__sxx")))
    scores = dm.join(sums.select(*key, "coef"), key).groupBy(*key, unit).agg(
        F.sum(F.col("__rd") * (F.col("__ry") - F.col("coef") * F.col("__rd"))).alias("__s"))
    meat = scores.groupBy(*key).agg(F.sum(F.col("__s") * F.col("__s")).alias("__meat"))
    g = F.col("n_unidades")
    se = F.when(g > 1, F.sqrt(F.col("__meat") * g / (g - 1)) / F.col("__sxx"))
    out = sums.join(meat, key, "left").select(
        *by, "coef", F.when(F.col("coef").isNotNull(), se).alias("se"),
        F.col("n_obs").cast("long").alias("n_obs"), F.col("n_unidades").cast("long").alias("n_unidades"),
    )
    return out


def att_bootstrap(panel: DataFrame, unit: str, time: str, y: str, cohort: str, by: Sequence[str] = (),
                  draws: int = 999, alpha: float = 0.05, seed: int = 20210101) -> DataFrame:
    """Multiplier bootstrap of the group-time effects with Rademacher unit weights.

    Each unit draws one weight per replicate (seeded by the unit, so the draw is reproducible
    and the same across cells; sums are formed per partition, without a row per replicate), the replicate deviation of a cell is
    the weighted sum of the units' influence terms, the standard error is the normalised
    interquartile range of the deviations, and the simultaneous band uses the 1 - alpha
    quantile of the largest standardised deviation across the cells of a group."""
    by = list(by)
    panel = reliable_checkpoint(panel.select(*by, unit, time, cohort, y))
    series = unit_series(panel, unit, time, y, cohort, by)
    diffs = unit_cell_differences(series, unit, by).where(F.col("d").isNotNull())
    cells = att_gt(panel, unit, time, y, cohort, by)
    stats = diffs.groupBy(*by, "grupo", "tempo").agg(
        F.avg(F.when(F.col("tratado"), F.col("d"))).alias("m1"), F.avg(F.when(~F.col("tratado"), F.col("d"))).alias("m0"),
        F.count_if(F.col("tratado")).alias("n1"), F.count_if(~F.col("tratado")).alias("n0"))
    stats = reliable_checkpoint(stats.where("n1 > 0 and n0 > 0").withColumn("cell", F.xxhash64(*by, "grupo", "tempo")))
    infl = diffs.join(stats, [*by, "grupo", "tempo"]).select(
        "cell", F.xxhash64(F.col(unit).cast("string")).alias("unit"),
        F.when(F.col("tratado"), (F.col("d") - F.col("m1")) / F.col("n1"))
        .otherwise(-(F.col("d") - F.col("m0")) / F.col("n0")).alias("psi"))

    def weighted_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of all replicates per cell over the units of one partition."""
        sums: dict[int, np.ndarray] = {}
        for frame in filter(len, frames):
            place, units = pd.factorize(frame["unit"])
            signs = np.stack([np.random.default_rng([seed, u & (2**64 - 1)]).integers(0, 2, draws, np.int8) for u in units.tolist()]) * 2 - 1
            for cell, rows in frame.groupby("cell").indices.items():
                sums[cell] = sums.get(cell, 0.0) + frame["psi"].to_numpy()[rows] @ signs[place[rows]]
        yield pd.DataFrame({"cell": pd.Series(list(sums), dtype="int64"), "devs": list(sums.values())})

    parts = infl.mapInPandas(weighted_sums, "cell bigint, devs array<double>").select("cell", F.posexplode("devs").alias("b", "part"))
    dev = parts.groupBy("cell", "b").agg(F.sum("part").alias("dev")).join(stats.select("cell", *by, "grupo", "tempo"), "cell")
    dev = reliable_checkpoint(dev.drop("cell"))
    iqr_norm = 2 * 0.6744897501960817
    spread = dev.groupBy(*by, "grupo", "tempo").agg(
        ((F.percentile("dev", 0.75) - F.percentile("dev", 0.25)) / F.lit(iqr_norm)).alias("se"))
    tstat = dev.join(spread, [*by, "grupo", "tempo"]).where(F.col("se") > 0).groupBy(*by, "b").agg(
        F.max(F.abs(F.col("dev")) / F.col("se")).alias("tmax"))
    key = by if by else ["__all"]
    crit = tstat.withColumn("__all", F.lit(1)) if not by else tstat
    crit = crit.groupBy(*key).agg(F.percentile("tmax", 1 - alpha).alias("c_critico"))
    out = cells.join(spread, [*by, "grupo", "tempo"], "left")
    if not by:
        out = out.withColumn("__all", F.lit(1))
    out = out.join(crit, key, "left")
    return out.select(
        *by, "grupo", "tempo", "att", "se", "c_critico",
        (F.col("att") - F.col("c_critico") * F.col("se")).alias("banda_inferior"),
        (F.col("att") + F.col("c_critico") * F.col("se")).alias("banda_superior"),
    )
