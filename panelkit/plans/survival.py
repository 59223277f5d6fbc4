"""How long micro-entrepreneurs keep their status, by adoption arm and time of start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import to_number
from panelkit.plans.payments import adoption_arms_job
from panelkit.plans.registry import lifespan_release, register_crosswalk, unit_cohorts
from panelkit.sources import Tables

HEAD_OFFICE = "0001"
FIRST_YEAR, LAST_YEAR = 1901, 2024
LAST_YEAR_BEFORE = 2020
GROUP = ["treat_quintil", "inicio"]


def company_municipalities(establishments: DataFrame) -> DataFrame:
    """(cnpj_basico, mun) of companies whose head offices lie in exactly one municipality."""
    offices = establishments.where(F.col("cnpj_ordem") == HEAD_OFFICE).select(
        F.col("cnpj_basico").try_cast("long").alias("cnpj_basico"), to_number("municipio").try_cast("long").alias("mun")).dropna()
    ends = offices.groupBy("cnpj_basico").agg(F.min("mun").alias("mun"), F.max("mun").alias("last"))
    return ends.where("mun = last").select("cnpj_basico", "mun")


def survival_curve(companies: DataFrame) -> DataFrame:
    """Per group and full year since the start: companies at risk, those that leave, and the share that
    stays on beyond it (product-limit estimate), from (group, duracao, saiu) of each company.

    Companies are counted by duration first, so all that follows works on a row per group and year."""
    counts = companies.groupBy(*GROUP, "duracao").agg(F.count("*").alias("n"), F.count_if("saiu").alias("saidas"))
    years = counts.groupBy(*GROUP).agg(F.max("duracao").alias("last")).select(*GROUP, F.explode(F.sequence(F.lit(0), "last")).alias("duracao"))
    filled = years.join(counts, [*GROUP, "duracao"], "left").fillna(0, ["n", "saidas"])
    onward = Window.partitionBy(*GROUP).orderBy("duracao").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = Window.partitionBy(*GROUP).orderBy("duracao").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = filled.withColumn("em_risco", F.sum("n").over(onward))
    kept = F.collect_list(1 - F.col("saidas") / F.col("em_risco")).over(upto)
    return at_risk.withColumn("kept", kept).select(
        *GROUP, F.col("duracao").cast("int").alias("tempo"), "em_risco", "saidas", F.aggregate("kept", F.lit(1.0), lambda a, b: a * b).alias("sobrevivencia"))


def mei_survival_by_arm(simples: DataFrame, establishments: DataFrame, mun_dir: DataFrame, arms: DataFrame) -> DataFrame:
    """Survival of companies that started up to 2020 (``antes``) and later (``depois``) in high- and low-adoption
    municipalities.  Companies without an end year stay until 2024."""
    spans = lifespan_release(simples).where(F.col("ano_ini").between(FIRST_YEAR, LAST_YEAR)).select("cnpj_basico", "ano_ini", "ano_fim")
    places = company_municipalities(establishments).join(register_crosswalk(mun_dir), "mun").join(unit_cohorts(arms), "id_municipio")
    left = F.col("ano_fim").between(FIRST_YEAR, LAST_YEAR)
    companies = spans.join(places, "cnpj_basico").select(
        "treat_quintil", F.when(F.col("ano_ini") <= LAST_YEAR_BEFORE, "antes").otherwise("depois").alias("inicio"),
        (F.when(left, F.col("ano_fim")).otherwise(LAST_YEAR) - F.col("ano_ini")).alias("duracao"), F.coalesce(left, F.lit(False)).alias("saiu"))
    return survival_curve(companies.where("duracao >= 0"))


def mei_survival_by_arm_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mei_survival_by_arm(t.simples, t.estabelecimentos, t.mun_dir, adoption_arms_job(spark, folder))
