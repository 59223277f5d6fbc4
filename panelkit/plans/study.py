"""The study's final dataset (register panel, formal jobs, adoption arm and matched flag), and where
municipalities are lost on the way to it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.covariates import matching_table_job
from panelkit.plans.jobs import JOBS, jobs_panel_job
from panelkit.plans.matching import buffered_sample, greedy_match, matched_flags, matching_units
from panelkit.plans.payments import early_payment_intensity_job
from panelkit.plans.registry import mei_panel_with_arms, registry_panel_job
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

FLAG = "keep_match_quintil"


def study_panel(mei: DataFrame, jobs: DataFrame, flags: DataFrame) -> DataFrame:
    """Every row of the register panel with arms ``mei``, with jobs and log jobs of the same
    municipality, sector and year (null where the jobs panel has none) and the municipality's
    matched flag.  Municipalities outside the matched sample stay, with flag 0."""
    cells = jobs.select("id_municipio", "setor", "ano", F.col(JOBS).alias("vinculos"), F.col("log_estoque").alias("log_vinculos"))
    members = flags.groupBy("id_municipio").agg(F.max(FLAG).alias(FLAG))
    joined = mei.join(cells, ["id_municipio", "setor", "ano"], "left").join(members, "id_municipio", "left")
    return joined.select(
        "mun", "id_municipio", "setor", "ano", "entradas", "saidas", "estoque_mei", "log_estoque", "vinculos", "log_vinculos",
        "treat_quintil", "ano_tratamento", F.coalesce(FLAG, F.lit(0)).alias(FLAG),
    )


def study_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    # The master table holds the adoption arms too, so payments and covariates are read once.
    table = reliable_checkpoint(matching_table_job(spark, folder))
    mei = mei_panel_with_arms(registry_panel_job(spark, folder), Tables(spark, folder).mun_dir, table)
    flags = matched_flags(table, greedy_match(matching_units(reliable_checkpoint(buffered_sample(table)))), FLAG)
    return study_panel(mei, jobs_panel_job(spark, folder), flags)


# What a municipality is missing at each stage of the study, in order.
STAGES = ["sem pagamentos", "sem populacao", "sem braco", "buffer", "sem par", "fora do painel"]
KEPT = "mantido"


def municipality_attrition(directory: DataFrame, passed: dict[str, DataFrame]) -> DataFrame:
    """The stage at which each municipality of the directory is lost, or ``mantido``.

    ``passed`` names for each of ``STAGES`` the table whose ``id_municipio`` got past it.  Ids and stages
    meet in one grouping, so no table is joined on its own."""
    ids = directory.select("id_municipio", F.lit("").alias("stage"))
    for stage in STAGES:
        ids = ids.unionByName(passed[stage].select("id_municipio", F.lit(stage).alias("stage")))
    met = ids.groupBy("id_municipio").agg(F.collect_set("stage").alias("met")).where(F.array_contains("met", ""))
    lost = F.filter(F.lit(STAGES), lambda stage: ~F.array_contains("met", stage))
    return met.select("id_municipio", F.coalesce(F.get(lost, F.lit(0)), F.lit(KEPT)).alias("etapa"))


def remaining_after_stages(attrition: DataFrame) -> dict[str, int]:
    """How many municipalities remain after each stage."""
    lost = {row.etapa: row["count"] for row in attrition.groupBy("etapa").count().collect()}
    left, remaining = sum(lost.values()), {}
    for stage in STAGES:
        left -= lost.get(stage, 0)
        remaining[stage] = left
    return remaining


def municipality_attrition_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    table = reliable_checkpoint(matching_table_job(spark, folder))
    sample = reliable_checkpoint(buffered_sample(table))
    pairs = greedy_match(matching_units(sample))
    paired = reliable_checkpoint(pairs.select(F.explode(F.array("id_tratado", "id_controle")).alias("id_municipio")))
    attrition = reliable_checkpoint(municipality_attrition(t.mun_dir, {
        "sem pagamentos": early_payment_intensity_job(spark, folder),
        "sem populacao": table,
        "sem braco": table.where("treat_quintil is not null"),
        "buffer": sample,
        "sem par": paired,
        "fora do painel": mei_panel_with_arms(registry_panel_job(spark, folder), t.mun_dir, table),
    }))
    logging.getLogger(__name__).info("municipalities that remain after each stage: %s", remaining_after_stages(attrition))
    return attrition
