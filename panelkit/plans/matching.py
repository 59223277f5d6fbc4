"""Comparison-unit selection: spatial buffer around treated municipalities, Mahalanobis
distances, greedy regional matching (plain, per-covariate caliper, propensity caliper),
matched samples and flags, and effects on the matched units."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.matching import (
    arm_covariances,
    box_lists,
    deferred_acceptance,
    knn_lists,
    nearest_controls,
    pooled_precision,
    whiten,
    whitening,
)
from panelkit.operators.ranking import global_rank
from panelkit.operators.spatial import arm_units, nearest_within_levels, pairs_within, spatial_buffer
from panelkit.session import reliable_checkpoint

BUFFER_KM = 30.0
ARM = "treat_quintil"
ARMS = {"tercil": "treat_tercil", "quartil": "treat_quartil", "quintil": "treat_quintil"}
CALIPER_SD = 0.25
# Matching covariates: education index, phone density, log population, log GDP per head,
# homicide rate (population and GDP per head enter as ln(1 + x)).
X = ["__x0", "__x1", "__x2", "__x3", "__x4"]
COVARIATES = ["idhm_e", "densidade_tel", "log_populacao", "log_pib_per_capita", "taxa_homicidio"]
DISTANCE_CALIPERS = {"0.25": 0.25, "0.5": 0.5, "1": 1.0, "sem caliper": None}
# Distances that differ by no more than this count as tied.
TIE = 1e-9
PAIR_COLUMNS = ["id_tratado", "id_controle", "cod_regiao", "distancia", "par"]


def close_control_pairs(table: DataFrame, arm: str = ARM, km: float = BUFFER_KM) -> DataFrame:
    """Treated-control pairs of an arm strictly closer than ``km``, in any region."""
    units = arm_units(table, arm)
    treated = units.where(F.col("__arm") == 1).select("id_municipio", "longitude", "latitude")
    controls = units.where(F.col("__arm") == 0).select("id_municipio", "longitude", "latitude")
    pairs = pairs_within(treated, controls, km)
    return pairs.groupBy(F.col("l_id_municipio").alias("id_tratado"), F.col("r_id_municipio").alias("id_controle")).agg(
        F.min("km").alias("km"))


def control_nearest_treated_km(table: DataFrame, arm: str = ARM) -> DataFrame:
    """Every control unit's nearest treated unit (any region, ties by smallest id) and its
    distance; null when there is no treated unit."""
    units = arm_units(table, arm)
    treated = units.where(F.col("__arm") == 1).select("id_municipio", "longitude", "latitude")
    controls = units.where(F.col("__arm") == 0).select("id_municipio", "longitude", "latitude")
    near = nearest_within_levels(controls, treated, "id_municipio", "id_municipio")
    best = near.groupBy("id_municipio").agg(
        F.min(F.struct(F.col("km").isNull().alias("n"), F.col("km").alias("km"), F.col("nearest_id").alias("t"))).alias("b"))
    return best.select("id_municipio", F.col("b.t").alias("id_tratado"), F.col("b.km").alias("km"))


def buffered_sample(table: DataFrame, arm: str = ARM, km: float = BUFFER_KM) -> DataFrame:
    return spatial_buffer(table, arm, km)


def covariate_columns() -> list[Column]:
    """The matching covariates of a master-table row, named as in ``X``."""
    return [
        F.col("idhm_e").cast("double").alias("__x0"), F.col("densidade_tel").cast("double").alias("__x1"),
        F.log1p(F.col("populacao").cast("double")).alias("__x2"),
        F.log1p(F.col("pib_per_capita").cast("double")).alias("__x3"),
        F.col("taxa_homicidio").cast("double").alias("__x4"),
    ]


def unit_name(covariates: list[Column]) -> Column:
    return F.concat_ws("|", "id_municipio", *[c.cast("string") for c in covariates])


def matching_units(sample: DataFrame, arm: str = ARM) -> DataFrame:
    """Distinct (id, arm, region, covariates) units of a buffered sample; ``uid`` tells
    apart rows of one id that carry different covariates."""
    units = sample.select("id_municipio", F.col(arm).cast("int").alias("__arm"), "cod_regiao", *covariate_columns())
    units = units.where(F.col("__arm").isin(0, 1)).distinct()
    return units.withColumn("uid", unit_name([F.col(c) for c in X]))


def _empty_pairs(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "id_tratado string, id_controle string, cod_regiao string, distancia double, par int")


def whitened_units(units: DataFrame, cols: list[str] = X) -> DataFrame | None:
    """The units with coordinates ``__z0..`` whose Euclidean distance is the Mahalanobis distance
    of ``cols`` under the pooled covariance; None when an arm has fewer than two units."""
    units = reliable_checkpoint(units.dropna(subset=cols))
    precision = pooled_precision(arm_covariances(units, cols))
    if precision is None:
        return None
    return whiten(units, cols, whitening(precision)).withColumnRenamed("cod_regiao", "__s")


def greedy_match(units: DataFrame, caliper_sd: float | None = None, score: DataFrame | None = None,
                 score_caliper_sd: float | None = None, max_distance: float | None = None, k: int = 48,
                 cols: list[str] = X, with_units: bool = False) -> DataFrame:
    """Greedy 1:1 regional matching without replacement on Mahalanobis distance.

    Treated units choose in ascending order of id and covariates, each taking the nearest
    untaken control of its region (ties by smallest control id).  ``caliper_sd`` allows only
    pairs within that many sample standard deviations on every covariate; ``score`` (uid, score)
    with ``score_caliper_sd`` only pairs within that many deviations of the score;
    ``max_distance`` only pairs at most that far apart.  ``with_units`` adds the ``uid`` of both units."""
    base = whitened_units(units, cols)
    columns = [*PAIR_COLUMNS, "uid_tratado", "uid_controle"] if with_units else PAIR_COLUMNS
    if base is None:
        return _empty_pairs(units.sparkSession).withColumns({"uid_tratado": F.lit(""), "uid_controle": F.lit("")}).select(*columns)
    return _match_whitened(base, caliper_sd, score, score_caliper_sd, max_distance, k, cols).select(*columns)


def _match_whitened(base: DataFrame, caliper_sd: float | None = None, score: DataFrame | None = None,
                    score_caliper_sd: float | None = None, max_distance: float | None = None, k: int = 48,
                    cols: list[str] = X) -> DataFrame:
    """The pairs of :func:`greedy_match` with the ``uid`` of both units, from whitened units."""
    dim = len(cols)
    if score is not None:
        base = base.join(score.select("uid", F.col("score").alias("__score")), "uid", "left")
    # Regions don't compete, so their units may be numbered one region after the other.
    order = ["__s", "id_municipio", *cols]
    treated = reliable_checkpoint(global_rank(base.where("__arm = 1"), order, rank_col="tid")[0])
    controls = reliable_checkpoint(global_rank(base.where("__arm = 0"), order, rank_col="cid")[0])
    boxed = caliper_sd is not None or score is not None
    if not boxed and max_distance is None:
        # Any control will do, so just as many units as the region has controls find one: the first.
        supply = controls.groupBy("__s").agg(F.count(F.lit(1)).alias("supply"))
        lucky = treated.groupBy("__s").agg(F.min("tid").alias("first")).join(supply, "__s")
        treated = treated.join(lucky, "__s").where(F.col("tid") < F.col("first") + F.col("supply")).drop("first", "supply")
    twins = treated.groupBy("__s", *cols).agg(F.min("tid").alias("point"))
    treated = reliable_checkpoint(treated.join(twins, ["__s", *cols]))
    points = treated.where(F.col("tid") == F.col("point"))

    if boxed:
        box = cols if caliper_sd is not None else ["__score"]
        spread = base.agg(*[F.stddev_samp(c).alias(c) for c in box]).first()
        widths = [(caliper_sd if caliper_sd is not None else score_caliper_sd) * (spread[c] or 0.0) for c in box]

    def nearest(askers: DataFrame, open_controls: DataFrame, size: int) -> DataFrame:
        if boxed:
            return box_lists(askers, open_controls, dim, box, widths, size)
        return nearest_controls(askers, open_controls, dim, size, max_distance=max_distance)

    sizes = {"k": k}
    prefs = nearest(points, controls, k)

    def extend(spent: DataFrame, taken: DataFrame) -> DataFrame:
        sizes["k"] *= 4
        more = nearest(points.join(spent, "point", "left_semi"), controls.join(taken, "cid", "left_anti"), sizes["k"])
        return more.withColumnRenamed("tid", "point")

    matches = deferred_acceptance(prefs.withColumnRenamed("tid", "point"), treated.select("tid", "point"), extend)
    chosen = treated.select("tid", F.col("uid").alias("uid_tratado"), F.col("id_municipio").alias("id_tratado"), F.col("__s").alias("cod_regiao"), *cols)
    taken = controls.select("cid", F.col("uid").alias("uid_controle"), F.col("id_municipio").alias("id_controle"))
    named = matches.join(chosen, "tid").join(taken, "cid")
    ranked, _ = global_rank(named, ["id_tratado", *cols, "tid"], rank_col="par")
    return ranked.select("uid_tratado", "uid_controle", "id_tratado", "id_controle", "cod_regiao", F.col("dist").alias("distancia"),
                         F.col("par").cast("int").alias("par"))


def nearest_pairs(units: DataFrame, nearest: int = 10, cols: list[str] = X) -> DataFrame:
    """For every treated unit its ``nearest`` controls of the same region by Mahalanobis distance.

    ``ordem`` is 1 plus the number of the region's controls nearer by more than TIE; all ties
    for the last place are kept.  The search runs over distinct covariate points on both sides,
    and lists that end within a tie are searched again with more points."""
    base = whitened_units(units, cols)
    if base is None:
        return units.sparkSession.createDataFrame([], "id_tratado string, id_controle string, cod_regiao string, distancia double, ordem int")
    dim = len(cols)
    base = reliable_checkpoint(base.join(base.groupBy("__arm", "__s", *cols).agg(F.min("uid").alias("point")), ["__arm", "__s", *cols]))
    points = base.where(F.col("uid") == F.col("point"))
    left = points.where("__arm = 1").withColumnRenamed("uid", "tid")
    controls = points.where("__arm = 0").withColumnRenamed("uid", "cid")
    sizes = base.where("__arm = 0").groupBy(F.col("point").alias("cid")).agg(F.count(F.lit(1)).alias("n"))
    found, k = None, nearest + 1
    while True:
        lists = knn_lists(left, controls, dim, k).join(sizes, "cid").withColumn("ordem", F.expr(
            f"1 + coalesce(sum(n) over (partition by tid order by dist range between unbounded preceding and {TIE}D preceding), 0)"))
        whole = Window.partitionBy("tid")
        lists = reliable_checkpoint(lists.withColumn("whole", F.max("exhaustive").over(whole) | (F.max("ordem").over(whole) > nearest)))
        part = lists.where("whole")
        found = part if found is None else found.unionByName(part)
        tied = lists.where("not whole").select("tid").distinct()
        if tied.isEmpty():
            break
        left, k = reliable_checkpoint(left.join(tied, "tid", "left_semi")), 4 * k
    near = found.where(F.col("ordem") <= nearest)
    treated = base.where("__arm = 1").select(F.col("point").alias("tid"), F.col("id_municipio").alias("id_tratado"), F.col("__s").alias("cod_regiao"))
    members = base.where("__arm = 0").select(F.col("point").alias("cid"), F.col("id_municipio").alias("id_controle"))
    return near.join(treated, "tid").join(members, "cid").select(
        "id_tratado", "id_controle", "cod_regiao", F.col("dist").alias("distancia"), F.col("ordem").cast("int").alias("ordem"))


def match_balance(units: DataFrame, calipers: dict[str, float | None] = DISTANCE_CALIPERS) -> DataFrame:
    """Units, covariate means and standardised mean differences per arm, before matching and
    after greedy matching under each caliper on the distance."""
    units = reliable_checkpoint(units)
    base = whitened_units(units)
    samples = units.select(F.lit("antes").alias("amostra"), "__arm", *X)
    for label, caliper in calipers.items():
        if base is None:
            break
        pairs = reliable_checkpoint(_match_whitened(base, max_distance=caliper))
        members = pairs.select(F.col("uid_tratado").alias("uid"), F.lit(1).alias("__arm")).unionByName(
            pairs.select(F.col("uid_controle").alias("uid"), F.lit(0).alias("__arm")))
        samples = samples.unionByName(units.join(members, ["uid", "__arm"], "left_semi").select(F.lit(label).alias("amostra"), "__arm", *X))
    values = F.inline(F.array(*[F.struct(F.lit(name).alias("covariavel"), F.col(c).alias("x")) for name, c in zip(COVARIATES, X)]))
    treated, control = F.col("__arm") == 1, F.col("__arm") == 0
    stats = samples.select("amostra", "__arm", values).groupBy("amostra", "covariavel").agg(
        F.count_if(treated).alias("n_tratados"), F.count_if(control).alias("n_controles"),
        F.avg(F.when(treated, F.col("x"))).alias("media_tratados"), F.avg(F.when(control, F.col("x"))).alias("media_controles"),
        F.stddev_samp(F.when(treated, F.col("x"))).alias("s"))
    # Samples without a single unit have rows as well.
    labels = units.sparkSession.createDataFrame([(s, c) for s in ("antes", *calipers) for c in COVARIATES], "amostra string, covariavel string")
    stats = reliable_checkpoint(stats)
    spread = stats.where("amostra = 'antes' and s > 0").select("covariavel", F.col("s").alias("spread"))
    full = labels.join(stats, ["amostra", "covariavel"], "left").join(spread, "covariavel", "left")
    return full.select(
        "amostra", "covariavel", F.coalesce("n_tratados", F.lit(0)).alias("n_tratados"), F.coalesce("n_controles", F.lit(0)).alias("n_controles"),
        "media_tratados", "media_controles", ((F.col("media_tratados") - F.col("media_controles")) / F.col("spread")).alias("dif_padronizada"))


def fit_logit(units: DataFrame, label: str, columns: list[str]) -> np.ndarray | None:
    """Coefficients (intercept first) of an unpenalised logistic regression, or None when the
    likelihood has no maximum.

    Newton steps, each from one aggregate over all units: log-likelihood, gradient and
    information matrix.  If some combination of covariates separates the arms, the information
    in its direction vanishes while the steps go on; that decides, not the size of any score."""
    moments = units.agg(F.count("*").alias("n"), *[f(c).alias(f"{k}{i}") for i, c in enumerate(columns) for k, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    if not moments["n"]:
        return None
    centre = np.array([moments[f"m{i}"] for i in range(len(columns))])
    scale = np.array([moments[f"s{i}"] or 1.0 for i in range(len(columns))])
    x = [F.lit(1.0)] + [(F.col(c) - float(centre[i])) / float(scale[i]) for i, c in enumerate(columns)]
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]

    def measure(beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        logit = sum((float(b) * c for b, c in zip(beta, x)), F.lit(0.0))
        p = F.when(logit > 0, 1 / (1 + F.exp(-logit))).otherwise(F.exp(logit) / (1 + F.exp(logit)))
        # log(1 + exp(logit)) without overflow.
        likelihood = F.col(label) * logit - F.greatest(logit, F.lit(0.0)) - F.log1p(F.exp(-F.abs(logit)))
        near = 1 / ((1 + F.exp(-F.abs(logit))) * (1 + F.exp(F.abs(logit))))  # p * (1 - p)
        row = units.agg(F.sum(likelihood), *[F.sum((F.col(label) - p) * c) for c in x], *[F.sum(near * x[i] * x[j]) for i, j in pairs]).first()
        information = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, row[1 + len(x) :]):
            information[i, j] = information[j, i] = value
        return row[0], np.array(row[1 : 1 + len(x)]), information

    beta = np.zeros(len(x))
    value, gradient, information = measure(beta)
    sizes, directions = np.linalg.eigh(information)
    free = directions[:, sizes > 1e-10 * sizes.max()]  # covariates that depend on each other have no say of their own
    least = 1e-9 * sizes.max()
    while True:
        within = free.T @ information @ free
        if np.linalg.eigvalsh(within).min() < least:
            return None
        step = free @ np.linalg.solve(within, free.T @ gradient)
        if np.abs(step).max() < 1e-10:
            slopes = beta[1:] / scale
            return np.concatenate([[beta[0] - slopes @ centre], slopes])
        new = measure(beta + step)
        while new[0] < value - 1e-9 * abs(value) and np.abs(step).max() > 1e-10:
            step = step / 2
            new = measure(beta + step)
        beta, (value, gradient, information) = beta + step, new


def propensity_scores(units: DataFrame) -> DataFrame:
    """Probability of the treated arm given the covariates, by unpenalised logistic regression;
    no rows when the likelihood has no maximum (full or partial separation, or no units)."""
    beta = fit_logit(units.withColumn("__label", F.col("__arm").cast("double")), "__label", X)
    named = units.select("uid", "id_municipio", F.col("__arm").alias("treat_quintil"), *X)
    if beta is None:
        named, beta = named.where(F.lit(False)), np.zeros(len(X) + 1)
    logit = sum((float(b) * F.col(c) for b, c in zip(beta[1:], X)), F.lit(float(beta[0])))
    scored = named.withColumn("logit", logit).withColumn("score", 1 / (1 + F.exp(-F.col("logit"))))
    return scored.select("uid", "id_municipio", "treat_quintil", "score", "logit")


def matched_sample(sample: DataFrame, pairs: DataFrame, arm: str = ARM) -> DataFrame:
    """Buffered-sample rows of the matched units of both arms with their pair number and
    unit weights.

    ``pairs`` names both units by ``uid``, so each row of a municipality with several
    units gets the pair of its own one."""
    members = pairs.select(F.col("uid_tratado").alias("__uid"), F.lit(1).alias("__a"), F.col("par").cast("int").alias("subclass")).unionByName(
        pairs.select(F.col("uid_controle").alias("__uid"), F.lit(0).alias("__a"), F.col("par").cast("int").alias("subclass")))
    rows = sample.withColumns({"__uid": unit_name(covariate_columns()), "__a": F.col(arm).cast("int")})
    return rows.join(members, ["__uid", "__a"]).select(*sample.columns, "subclass", F.lit(1.0).alias("weights"))


def matched_flags(table: DataFrame, pairs: DataFrame, flag: str = "keep_match_quintil") -> DataFrame:
    """Every master-table row with a 0/1 flag for membership (by id) in the matched pairs."""
    ids = pairs.select(F.col("id_tratado").alias("id_municipio")).unionByName(
        pairs.select(F.col("id_controle").alias("id_municipio"))).distinct().withColumn("__m", F.lit(1))
    return table.join(ids, "id_municipio", "left").select(
        *table.columns, F.coalesce("__m", F.lit(0)).cast("int").alias(flag))


# ---- jobs over a data folder -------------------------------------------------------------

def _table(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.covariates import matching_table_job

    return matching_table_job(spark, folder)


def close_control_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return close_control_pairs(_table(spark, folder))


def control_nearest_treated_km_job(spark: SparkSession, folder: str) -> DataFrame:
    return control_nearest_treated_km(_table(spark, folder))


def buffered_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return buffered_sample(_table(spark, folder))


def _buffered(spark: SparkSession, folder: str, arm: str = ARM) -> DataFrame:
    return reliable_checkpoint(buffered_sample(_table(spark, folder), arm))


def greedy_match_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return greedy_match(matching_units(_buffered(spark, folder)))


def mahalanobis_candidate_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return nearest_pairs(matching_units(_buffered(spark, folder)))


def match_balance_by_caliper_job(spark: SparkSession, folder: str) -> DataFrame:
    return match_balance(matching_units(_buffered(spark, folder)))


def caliper_match_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return greedy_match(matching_units(_buffered(spark, folder)), caliper_sd=CALIPER_SD)


def propensity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    return propensity_scores(matching_units(_buffered(spark, folder))).drop("uid")


def propensity_caliper_match_job(spark: SparkSession, folder: str) -> DataFrame:
    units = matching_units(_buffered(spark, folder))
    scores = propensity_scores(units)
    return greedy_match(units, score=scores, score_caliper_sd=CALIPER_SD)


def matched_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    sample = _buffered(spark, folder)
    return matched_sample(sample, greedy_match(matching_units(sample), with_units=True))


def matched_flags_greedy_job(spark: SparkSession, folder: str) -> DataFrame:
    table = reliable_checkpoint(_table(spark, folder))
    return matched_flags(table, greedy_match(matching_units(buffered_sample(table))))


def matched_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """The study's final flags: buffer, regional Mahalanobis matching restricted by a
    0.25-deviation caliper on the fitted propensity score, and a keep flag on every row."""
    table = reliable_checkpoint(_table(spark, folder))
    units = matching_units(reliable_checkpoint(buffered_sample(table)))
    pairs = greedy_match(units, score=propensity_scores(units), score_caliper_sd=CALIPER_SD)
    return matched_flags(table, pairs)


def greedy_match_all_arms_job(spark: SparkSession, folder: str) -> DataFrame:
    table = reliable_checkpoint(_table(spark, folder))
    out = None
    for label, arm in ARMS.items():
        pairs = greedy_match(matching_units(reliable_checkpoint(buffered_sample(table, arm)), arm))
        pairs = pairs.select(F.lit(label).alias("braco"), *PAIR_COLUMNS)
        out = pairs if out is None else out.unionByName(pairs)
    return out


def att_gt_matched_mei_job(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.operators.effects import att_gt
    from panelkit.plans.effects import MEI, mei_total
    from panelkit.plans.registry import mei_panel_with_arms_job

    pairs = greedy_match_pairs_job(spark, folder)
    members = pairs.select(F.col("id_tratado").alias("id_municipio"), F.lit(1).alias("treat_quintil")).unionByName(
        pairs.select(F.col("id_controle").alias("id_municipio"), F.lit(0).alias("treat_quintil"))).distinct()
    panel = mei_total(mei_panel_with_arms_job(spark, folder)).join(members, ["id_municipio", "treat_quintil"], "left_semi")
    return att_gt(panel, **MEI)


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

_KM_SQL = """6378.388 * acos(GREATEST(-1.0, LEAST(1.0,
    sin(radians(t.latitude)) * sin(radians(c.latitude))
    + cos(radians(t.latitude)) * cos(radians(c.latitude)) * cos(radians(t.longitude) - radians(c.longitude)))))"""


def _units_sql() -> str:
    from panelkit.plans.covariates import MATCHING_TABLE_SQL

    return f"SELECT DISTINCT id_municipio, longitude, latitude, treat_quintil FROM ({MATCHING_TABLE_SQL})"


CLOSE_CONTROL_PAIRS_SQL = f"""
WITH u AS ({_units_sql()}),
p AS (SELECT t.id_municipio AS id_tratado, c.id_municipio AS id_controle, {_KM_SQL} AS km
      FROM u t JOIN u c ON t.treat_quintil = 1 AND c.treat_quintil = 0)
SELECT id_tratado, id_controle, MIN(km) AS km FROM p WHERE km < 30 GROUP BY id_tratado, id_controle
"""

CONTROL_NEAREST_TREATED_KM_SQL = f"""
WITH u AS ({_units_sql()}),
c AS (SELECT DISTINCT id_municipio, longitude, latitude FROM u WHERE treat_quintil = 0),
t AS (SELECT DISTINCT id_municipio, longitude, latitude FROM u WHERE treat_quintil = 1),
p AS (SELECT c.id_municipio, t.id_municipio AS id_tratado, {_KM_SQL} AS km FROM c LEFT JOIN t ON true)
SELECT id_municipio, arg_min(id_tratado, (km, id_tratado)) AS id_tratado, MIN(km) AS km FROM p GROUP BY id_municipio
"""


def _buffered_sql() -> str:
    from panelkit.plans.covariates import MATCHING_TABLE_SQL

    return f"""
WITH m AS ({MATCHING_TABLE_SQL}),
close AS (SELECT DISTINCT id_controle FROM ({CLOSE_CONTROL_PAIRS_SQL}))
SELECT * FROM m WHERE treat_quintil IS NOT NULL
  AND NOT (treat_quintil = 0 AND id_municipio IN (SELECT id_controle FROM close))
"""


BUFFERED_SAMPLE_SQL = _buffered_sql()
