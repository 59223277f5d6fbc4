"""Municipal covariates, homicide rates, the matching master table and its imputation
report, and the jobs panel carrying each municipality's adoption year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import macro_region, normalize_id, per_capita, point_xy, to_number
from panelkit.sources import Tables, read_csv_with_preamble

COVARIATE_YEAR, PHONE_MONTH, EDUCATION_YEAR = 2019, 12, 2010
# Columns whose gaps the matching master table fills with zero, coordinates included.
IMPUTED = ["taxa_homicidio", "pib_per_capita", "idhm_e", "densidade_tel", "populacao", "longitude", "latitude"]
# Layout of the statistics portal's homicide export after its title line.
HOMICIDE_EXPORT_SCHEMA = T.StructType([
    T.StructField("sigla_uf", T.StringType()), T.StructField("codigo_municipio", T.StringType()),
    T.StructField("nome_municipio", T.StringType()), T.StructField("taxa_2017", T.StringType()),
    T.StructField("taxa_2018", T.StringType()), T.StructField("taxa_2019", T.StringType()),
])


def municipal_covariates(mun_dir: DataFrame, pib: DataFrame, populacao: DataFrame, telefonia: DataFrame,
                         idhm: DataFrame, year: int = COVARIATE_YEAR) -> DataFrame:
    """One cross-section of covariates: directory rows with centroid coordinates, inner
    joined to the year's GDP and population pairs, left joined to December phone density
    and the 2010 education index.  All joins are on the exact id text, so every input is
    shuffled once on the same key and the joins reuse that partitioning."""
    lon, lat = point_xy("centroide")
    d = mun_dir.select("id_municipio", "nome", "sigla_uf", lon.alias("longitude"), lat.alias("latitude"))
    gdp = pib.where(F.col("ano") == year).select("id_municipio", "pib")
    pop = populacao.where(F.col("ano") == year).select("id_municipio", "populacao")
    tel = telefonia.where((F.col("ano") == year) & (F.col("mes") == PHONE_MONTH)).select(
        "id_municipio", F.col("densidade").alias("densidade_tel"))
    edu = idhm.where(F.col("ano") == EDUCATION_YEAR).select("id_municipio", "idhm_e")
    out = d.join(gdp.join(pop, "id_municipio"), "id_municipio").join(tel, "id_municipio", "left").join(
        edu, "id_municipio", "left")
    return out.select(
        "id_municipio", "nome", "sigla_uf", "longitude", "latitude", "populacao", "densidade_tel", "idhm_e",
        per_capita("pib", "populacao").alias("pib_per_capita"),
    )


def read_homicide_export(spark: SparkSession, path: str) -> DataFrame:
    """The portal's CSV export: skip the title line, header on the second line."""
    return read_csv_with_preamble(spark, path, HOMICIDE_EXPORT_SCHEMA, skip_lines=1, sep=";")


def homicide_rates(homicidios: DataFrame) -> DataFrame:
    """2019 homicide rate per row keyed by the standard 7-digit id (bad codes give
    ``0000000``; empty or unreadable rates give null)."""
    return homicidios.select(
        normalize_id("codigo_municipio").alias("id_municipio"), to_number("taxa_2019").alias("taxa_homicidio")
    )


def matching_master(arms: DataFrame, covariates: DataFrame, homicides: DataFrame) -> DataFrame:
    """Adoption arms left joined to covariates (without their name, state and population)
    and homicide rates, with the macro region; gaps are not filled yet."""
    cov = covariates.drop("nome", "sigla_uf", "populacao")
    t = arms.join(cov, "id_municipio", "left").join(homicides, "id_municipio", "left")
    return t.select(
        "Municipio_Ibge", "Municipio", "Estado", "intensidade_pix_bruta", "id_municipio", "populacao",
        "intensidade_relativa", "treat_tercil", "treat_quartil", "treat_quintil", "longitude", "latitude",
        "densidade_tel", "idhm_e", "pib_per_capita", "taxa_homicidio",
        macro_region("id_municipio").alias("cod_regiao"),
    )


def matching_table(arms: DataFrame, covariates: DataFrame, homicides: DataFrame, imputed=IMPUTED) -> DataFrame:
    """Master table for matching with the listed gaps filled with zero."""
    t = matching_master(arms, covariates, homicides)
    return t.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(t.schema[c].dataType)) for c in imputed})


def imputation_report(arms: DataFrame, covariates: DataFrame, homicides: DataFrame, imputed=IMPUTED) -> DataFrame:
    """Per filled column, how many master-table rows were null before the zero fill."""
    t = matching_master(arms, covariates, homicides)
    counts = t.agg(F.count(F.lit(1)).alias("n_linhas"), *[F.count_if(F.col(c).isNull()).alias(c) for c in imputed])
    stack = ", ".join(f"'{c}', `{c}`" for c in imputed)
    return counts.select(F.expr(f"stack({len(imputed)}, {stack}) as (coluna, n_imputados)"), "n_linhas").select(
        "coluna", F.col("n_imputados").cast("long"), F.col("n_linhas").cast("long"))


# ---- jobs over a data folder -------------------------------------------------------------

def municipal_covariates_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return municipal_covariates(t.mun_dir, t.pib, t.populacao, t.telefonia, t.idhm)


def homicide_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    return homicide_rates(Tables(spark, folder).homicidios)


def _master_inputs(spark: SparkSession, folder: str):
    from panelkit.plans.payments import adoption_arms_job

    return adoption_arms_job(spark, folder), municipal_covariates_job(spark, folder), homicide_rates_job(spark, folder)


def matching_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return matching_table(*_master_inputs(spark, folder))


def imputation_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return imputation_report(*_master_inputs(spark, folder))


def jobs_panel_with_treatment_year_job(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.jobs import jobs_panel, sector_jobs_once
    from panelkit.plans.payments import adoption_arms_job
    from panelkit.plans.registry import unit_cohorts

    cohorts = unit_cohorts(adoption_arms_job(spark, folder)).select("id_municipio", "ano_tratamento")
    jobs = sector_jobs_once(spark, folder).join(cohorts, "id_municipio", "inner")
    return jobs_panel(jobs, extra_keys=("ano_tratamento",))


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

_NUM_SQL = "CASE WHEN isnan(TRY_CAST({c} AS DOUBLE)) THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END"
_POINT = r"'^\s*POINT\s*\(\s*(\S+)\s+(\S+)\s*\)\s*$'"

MUNICIPAL_COVARIATES_SQL = f"""
WITH d AS (SELECT id_municipio, nome, sigla_uf,
                  TRY_CAST(NULLIF(regexp_extract(centroide, {_POINT}, 1), '') AS DOUBLE) AS longitude,
                  TRY_CAST(NULLIF(regexp_extract(centroide, {_POINT}, 2), '') AS DOUBLE) AS latitude FROM mun_dir),
pp AS (SELECT g.id_municipio, g.pib, p.populacao FROM pib g JOIN populacao p
       ON g.id_municipio = p.id_municipio AND g.ano = p.ano WHERE g.ano = 2019)
SELECT d.id_municipio, d.nome, d.sigla_uf, d.longitude, d.latitude, pp.populacao, t.densidade AS densidade_tel,
       i.idhm_e, CASE WHEN pp.populacao <> 0 AND pp.pib IS NOT NULL THEN CAST(pp.pib AS DOUBLE) / pp.populacao END
       AS pib_per_capita
FROM d JOIN pp ON d.id_municipio = pp.id_municipio
LEFT JOIN (SELECT * FROM telefonia WHERE ano = 2019 AND mes = 12) t ON d.id_municipio = t.id_municipio
LEFT JOIN (SELECT * FROM idhm WHERE ano = 2010) i ON d.id_municipio = i.id_municipio
"""

_ID_SQL = "CASE WHEN TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT) IS NULL THEN '0000000' " \
          "ELSE printf('%07d', TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT)) END"

HOMICIDE_RATES_SQL = f"""
SELECT {_ID_SQL.format(c='codigo_municipio')} AS id_municipio, {_NUM_SQL.format(c='taxa_2019')} AS taxa_homicidio
FROM homicidios
"""


def _master_sql(filled: bool) -> str:
    from panelkit.plans.payments import ADOPTION_ARMS_SQL

    def col(c):
        return f"COALESCE({c}, 0) AS {c}" if filled and c in IMPUTED else c

    cols = ["Municipio_Ibge", "Municipio", "Estado", "intensidade_pix_bruta", "id_municipio", "populacao",
            "intensidade_relativa", "treat_tercil", "treat_quartil", "treat_quintil", "longitude", "latitude",
            "densidade_tel", "idhm_e", "pib_per_capita", "taxa_homicidio", "cod_regiao"]
    return f"""
WITH a AS ({ADOPTION_ARMS_SQL}),
c AS ({MUNICIPAL_COVARIATES_SQL}),
h AS ({HOMICIDE_RATES_SQL}),
t AS (SELECT a.*, c.longitude, c.latitude, c.densidade_tel, c.idhm_e, c.pib_per_capita, h.taxa_homicidio,
             substr(a.id_municipio, 1, 1) AS cod_regiao
      FROM a LEFT JOIN c ON a.id_municipio = c.id_municipio LEFT JOIN h ON a.id_municipio = h.id_municipio)
SELECT {', '.join(col(c) for c in cols)} FROM t
"""


MATCHING_TABLE_SQL = _master_sql(True)

IMPUTATION_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS coluna, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_imputados, "
    f"CAST(COUNT(*) AS BIGINT) AS n_linhas FROM ({_master_sql(False)})"
    for c in IMPUTED
)


def _jobs_panel_with_treatment_year_sql() -> str:
    from panelkit.plans.jobs import JOBS_BY_SECTOR_SQL
    from panelkit.plans.payments import ADOPTION_ARMS_SQL

    return f"""
WITH arms AS ({ADOPTION_ARMS_SQL}),
co AS (SELECT id_municipio, CASE WHEN MAX(treat_quintil) = 1 THEN 2021 ELSE 0 END AS ano_tratamento
       FROM arms WHERE treat_quintil IS NOT NULL GROUP BY id_municipio HAVING COUNT(DISTINCT treat_quintil) = 1),
base AS (SELECT j.*, co.ano_tratamento FROM ({JOBS_BY_SECTOR_SQL}) j JOIN co ON j.id_municipio = co.id_municipio),
cell AS (SELECT id_municipio, setor, ano,
                first(quantidade_vinculos_ativos ORDER BY nome_municipio ASC NULLS LAST) AS q,
                first(ano_tratamento ORDER BY nome_municipio ASC NULLS LAST) AS tr
         FROM base GROUP BY id_municipio, setor, ano),
cells AS (SELECT * FROM cell
          UNION ALL SELECT id_municipio, 'Total', ano, SUM(q), tr FROM cell GROUP BY id_municipio, ano, tr),
units AS (SELECT id_municipio, MIN(nome_municipio) AS nome_municipio FROM base GROUP BY id_municipio),
g AS (SELECT u.id_municipio, u.nome_municipio, s.setor, y.ano FROM units u
      CROSS JOIN (VALUES ('Agro'), ('Industria'), ('Servicos'), ('Setor Publico'), ('Total')) s(setor)
      CROSS JOIN (SELECT DISTINCT ano FROM base) y)
SELECT g.id_municipio, g.setor, g.ano, CAST(COALESCE(c.tr, 0) AS INTEGER) AS ano_tratamento,
       COALESCE(c.q, 0.0) AS quantidade_vinculos_ativos, g.nome_municipio,
       CAST(ln(1 + CAST(COALESCE(c.q, 0.0) AS FLOAT)) AS FLOAT) AS log_estoque
FROM g LEFT JOIN cells c ON g.id_municipio = c.id_municipio AND g.setor = c.setor AND g.ano = c.ano
"""


JOBS_PANEL_WITH_TREATMENT_YEAR_SQL = _jobs_panel_with_treatment_year_sql()
