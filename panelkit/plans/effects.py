"""Adoption effects on micro-entrepreneur stock and on formal jobs: group-time effects,
their summaries and event-study profiles, effects adjusted for covariates, two-way fixed
effects, bootstrap bands and the regression table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import normalize_id
from panelkit.functions.sectors import TOTAL
from panelkit.operators.adjusted import att_gt_adjusted
from panelkit.operators.effects import att_bootstrap, att_event_series, att_gt, att_summary, event_study, event_study_bands, twfe
from panelkit.operators.regression import fixed_effects
from panelkit.plans.matching import X, covariate_columns
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

MEI = dict(unit="mun", time="ano", y="log_estoque", cohort="ano_tratamento")
JOBS = dict(unit="id_municipio", time="ano", y="log_estoque", cohort="ano_tratamento")


def _treated_now(cohort: str = "ano_tratamento", time: str = "ano"):
    return F.when((F.col(cohort) > 0) & (F.col(time) >= F.col(cohort)), F.lit(1)).otherwise(F.lit(0))


def mei_total(panel_with_arms: DataFrame) -> DataFrame:
    return panel_with_arms.where(F.col("setor") == TOTAL)


def jobs_total_with_cohorts(jobs_panel: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Total jobs rows with each id's adoption cohort (ids without a single arm dropped)."""
    total = jobs_panel.where(F.col("setor") == TOTAL).select(
        "id_municipio", "ano", F.col("log_estoque").cast("double").alias("log_estoque"))
    return total.join(cohorts.select("id_municipio", "ano_tratamento"), "id_municipio", "inner")


def unit_covariates(panel: DataFrame, table: DataFrame, unit: str = "mun") -> DataFrame:
    """The matching covariates of each panel unit, taken from the master table by municipality id;
    units with several different rows of covariates are left out."""
    values = table.select("id_municipio", *covariate_columns()).distinct()
    found = panel.select(unit, "id_municipio").distinct().join(values, "id_municipio").select(unit, *X).distinct()
    return found.groupBy(unit).agg(F.count("*").alias("rows"), *[F.first(c).alias(c) for c in X]).where("rows = 1").drop("rows")


def regression_table(panel: DataFrame, populacao: DataFrame) -> DataFrame:
    """Adoption effect on log stock, without and with log jobs and log population, for all
    municipalities (``todos``) and for the matched ones (``pareados``)."""
    people = populacao.groupBy(normalize_id("id_municipio").alias("id_municipio"), F.col("ano").cast("int").alias("ano")).agg(F.max("populacao").alias("p"))
    total = mei_total(panel).select("mun", "id_municipio", "ano", "log_estoque", "log_vinculos", "keep_match_quintil", _treated_now().alias("d"))
    rows = total.join(people, ["id_municipio", "ano"], "left").withColumn("log_populacao", F.log1p(F.col("p").cast("double")))
    samples = F.when(F.col("keep_match_quintil") == 1, F.array(F.lit("todos"), F.lit("pareados"))).otherwise(F.array(F.lit("todos")))
    rows = reliable_checkpoint(rows.withColumn("amostra", F.explode(samples)))
    table = None
    for model, terms in (("base", ["d"]), ("controles", ["d", "log_vinculos", "log_populacao"])):
        part = fixed_effects(rows, "mun", "ano", "log_estoque", terms, by="amostra", groups=["todos", "pareados"])
        part = part.select(F.col("grupo").alias("amostra"), F.lit(model).alias("modelo"), "termo", "coef", "se", "n_obs", "n_unidades")
        table = part if table is None else table.unionByName(part)
    return table


# ---- jobs over a data folder -------------------------------------------------------------

def _mei_panel(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.registry import mei_panel_with_arms_job

    return mei_panel_with_arms_job(spark, folder)


def _jobs_panel(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.jobs import jobs_panel_job
    from panelkit.plans.payments import adoption_arms_job
    from panelkit.plans.registry import unit_cohorts

    return jobs_total_with_cohorts(jobs_panel_job(spark, folder), unit_cohorts(adoption_arms_job(spark, folder)))


def att_gt_mei_job(spark: SparkSession, folder: str) -> DataFrame:
    return att_gt(mei_total(_mei_panel(spark, folder)), **MEI)


def att_gt_mei_by_sector_job(spark: SparkSession, folder: str) -> DataFrame:
    return att_gt(_mei_panel(spark, folder), **MEI, by=["setor"])


def att_gt_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    return att_gt(_jobs_panel(spark, folder), **JOBS)


def att_gt_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return att_summary(att_gt(mei_total(_mei_panel(spark, folder)), **MEI, with_variance=True))


def att_event_series_job(spark: SparkSession, folder: str) -> DataFrame:
    return att_event_series(att_gt_mei_job(spark, folder))


def event_study_mei_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_study(att_gt_mei_job(spark, folder))


def event_study_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_study(att_gt_jobs_job(spark, folder))


def twfe_mei_job(spark: SparkSession, folder: str) -> DataFrame:
    return twfe(mei_total(_mei_panel(spark, folder)), "mun", "ano", "log_estoque", _treated_now(), "ano_tratamento")


def twfe_mei_by_sector_job(spark: SparkSession, folder: str) -> DataFrame:
    return twfe(_mei_panel(spark, folder), "mun", "ano", "log_estoque", _treated_now(), "ano_tratamento", by=["setor"])


def twfe_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    return twfe(_jobs_panel(spark, folder), "id_municipio", "ano", "log_estoque", _treated_now(), "ano_tratamento")


def att_bootstrap_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return att_bootstrap(mei_total(_mei_panel(spark, folder)), **MEI)


def att_gt_mei_doubly_robust_job(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.covariates import matching_table_job
    from panelkit.plans.registry import mei_panel_with_arms, registry_panel_job

    # The master table holds the adoption arms too, so payments are read once.
    table = reliable_checkpoint(matching_table_job(spark, folder))
    panel = reliable_checkpoint(mei_total(mei_panel_with_arms(registry_panel_job(spark, folder), Tables(spark, folder).mun_dir, table)))
    return att_gt_adjusted(panel, unit_covariates(panel, table), X, **MEI)


def event_study_mei_bands_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_study_bands(mei_total(_mei_panel(spark, folder)), **MEI)


def mei_regression_table_job(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.study import study_panel_job

    return regression_table(study_panel_job(spark, folder), Tables(spark, folder).populacao)
