"""Employer-census jobs: sector table, warehouse-style extract, balanced panels, audits,
sector presets and jobs by education level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import (
    JOBS_RULES,
    REGISTRY_RULES,
    SECTORS,
    division_from_number,
    division_from_text,
    log_stock,
    sector,
    sector_overwrite,
)
from panelkit.functions.sectors import RESIDUAL, TOTAL
from panelkit.operators.panel import add_total, balance, grid, observed_axis
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

JOBS = "quantidade_vinculos_ativos"
PANEL_SECTORS = SECTORS + [TOTAL]
CENSUS_YEARS = (2016, 2024)


def jobs_by_sector(rais: DataFrame, mun_dir: DataFrame, years: tuple[int, int] = CENSUS_YEARS) -> DataFrame:
    """Active jobs per (year, municipality, name, sector), residual sector excluded.

    Facts are summed per (year, id, sector) before the directory join, so the large table
    is reduced by a map-side partial aggregate first (a hot municipality collapses to a few
    rows per task); the raw directory is then joined, so repeated directory rows multiply
    a municipality's jobs and every spelling of a name gets its own group, and the joined
    rows are summed again.  All-null sums become 0.0.
    """
    first, last = years
    facts = rais.where(F.col("ano").between(first, last)).select(
        F.col("ano").cast("int").alias("ano"),
        "id_municipio",
        sector(division_from_text("cnae_2"), JOBS_RULES).alias("setor"),
        F.col(JOBS),
    ).where(F.col("setor") != RESIDUAL)
    partial = facts.groupBy("ano", "id_municipio", "setor").agg(F.sum(JOBS).alias(JOBS))
    names = mun_dir.select("id_municipio", F.col("nome").alias("nome_municipio"))
    joined = partial.join(names, "id_municipio", "left")
    return joined.groupBy("ano", "id_municipio", "nome_municipio", "setor").agg(
        F.coalesce(F.sum(JOBS).cast("double"), F.lit(0.0)).alias(JOBS)
    )


def jobs_extract(rais: DataFrame, mun_dir: DataFrame, after_year: int = 2015) -> DataFrame:
    """Establishment rows after ``after_year`` with the municipality name: a left join to
    the distinct (id, name) pairs of the directory.  Nothing is aggregated."""
    names = mun_dir.select("id_municipio", F.col("nome").alias("id_municipio_nome")).distinct()
    facts = rais.where(F.col("ano") > after_year).select(
        F.col("ano").cast("int").alias("ano"), "id_municipio", JOBS, "cnae_2"
    )
    return facts.join(names, "id_municipio", "left").select("ano", "id_municipio", "id_municipio_nome", JOBS, "cnae_2")


def population_extract(populacao: DataFrame, uf_dir: DataFrame, mun_dir: DataFrame) -> DataFrame:
    """Population rows with state and municipality names (left joins to distinct pairs)."""
    states = uf_dir.select(F.col("sigla").alias("sigla_uf"), F.col("nome").alias("sigla_uf_nome")).distinct()
    names = mun_dir.select("id_municipio", F.col("nome").alias("id_municipio_nome")).distinct()
    pop = populacao.select(F.col("ano").cast("int").alias("ano"), "sigla_uf", "id_municipio", "populacao")
    return (
        pop.join(states, "sigla_uf", "left")
        .join(names, "id_municipio", "left")
        .select("ano", "sigla_uf", "sigla_uf_nome", "id_municipio", "id_municipio_nome", "populacao")
    )


def _smallest_name_cell(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the smallest non-null name."""
    best = F.min(F.struct(F.col("nome_municipio").isNull().alias("n"), "nome_municipio", *values))
    return df.groupBy(*keys).agg(best.alias("b")).select(*keys, *[F.col(f"b.{v}").alias(v) for v in values])


def jobs_panel(jobs: DataFrame, extra_keys: tuple[str, ...] = (), with_total: bool = True) -> DataFrame:
    """Balanced id x sector x observed years panel of jobs, over the four sectors and, unless
    ``with_total`` is false, their Total.

    Null ids are dropped; where several names share a cell the smallest non-null name's
    row wins; Total sums the four sectors per (id, year[, extra keys]); cells without a row
    get 0 in every measure (``extra_keys`` columns included); the id's smallest non-null
    name and ``log_estoque = ln(1 + jobs)`` in single precision are attached.
    """
    base = jobs.where(F.col("id_municipio").isNotNull())
    measures = [JOBS, *extra_keys]
    cells = _smallest_name_cell(base, ["id_municipio", "setor", "ano"], measures)
    if with_total:
        cells = add_total(cells, ["id_municipio", "ano", *extra_keys], "setor", [JOBS], TOTAL)
    units = base.groupBy("id_municipio").agg(F.min("nome_municipio").alias("nome_municipio"))
    skeleton = grid(units, {"setor": PANEL_SECTORS if with_total else SECTORS, "ano": observed_axis(base, "ano")})
    fill = {JOBS: 0.0, **{k: 0 for k in extra_keys}}
    panel = balance(skeleton, cells, ["id_municipio", "setor", "ano"], fill)
    return panel.select(
        "id_municipio", "setor", "ano", *extra_keys, JOBS, "nome_municipio",
        log_stock(JOBS, single=True).alias("log_estoque"),
    )


def _micro_sums(rais: DataFrame, sector_col) -> DataFrame:
    """Jobs per id, sector and year.  The sums are written once, since a panel takes its units,
    its years and its cells from them; the microdata are read a single time."""
    facts = rais.where(F.col("id_municipio").isNotNull()).select(
        "id_municipio", F.col("ano").cast("int").alias("ano"), sector_col.alias("setor"), F.col(JOBS)
    )
    sums = facts.groupBy("id_municipio", "setor", "ano").agg(F.coalesce(F.sum(JOBS).cast("double"), F.lit(0.0)).alias(JOBS))
    return reliable_checkpoint(sums)


def jobs_panel_from_micro(rais: DataFrame) -> DataFrame:
    """Four-sector panel straight from microdata: numeric division rule, axes taken
    before the residual sector is removed (a unit or year seen only there stays as zeros),
    log in double precision."""
    sums = _micro_sums(rais, sector(division_from_number("cnae_2", 1000), JOBS_RULES))
    units = sums.select("id_municipio").distinct()
    skeleton = grid(units, {"setor": SECTORS, "ano": observed_axis(sums, "ano")})
    panel = balance(skeleton, sums.where(F.col("setor") != RESIDUAL), ["id_municipio", "setor", "ano"], {JOBS: 0.0})
    return panel.select("id_municipio", "setor", "ano", JOBS, log_stock(JOBS).alias("log_estoque"))


def jobs_panel_from_micro_filtered(rais: DataFrame) -> DataFrame:
    """Memory-saving variant: overwriting sector rules (84 ends as Servicos), residual
    groups removed before the grid, log in single precision."""
    sums = _micro_sums(rais, sector_overwrite(division_from_number("cnae_2", 1000))).where(F.col("setor") != RESIDUAL)
    units = sums.select("id_municipio").distinct()
    skeleton = grid(units, {"setor": SECTORS, "ano": observed_axis(sums, "ano")})
    panel = balance(skeleton, sums, ["id_municipio", "setor", "ano"], {JOBS: 0.0})
    return panel.select("id_municipio", "setor", "ano", JOBS, log_stock(JOBS, single=True).alias("log_estoque"))


def jobs_balance_audit(jobs: DataFrame) -> DataFrame:
    """Cells of the sector jobs table missing from, or repeated in, the full
    id x four sectors x observed years grid."""
    from panelkit.operators.panel import audit_balance

    base = jobs.where(F.col("id_municipio").isNotNull())
    units = base.select("id_municipio").distinct()
    skeleton = grid(units, {"setor": SECTORS, "ano": observed_axis(base, "ano")})
    return audit_balance(base, skeleton, ["id_municipio", "setor", "ano"])


def sector_presets(rais: DataFrame, estabelecimentos: DataFrame) -> DataFrame:
    """Every distinct activity code of the census and the register with its division and
    its sector under the three rule presets."""
    codes = rais.select(F.lit("rais").alias("fonte"), F.col("cnae_2").alias("codigo")).unionByName(
        estabelecimentos.select(F.lit("registro").alias("fonte"), F.col("cnae_fiscal_principal").alias("codigo"))
    ).distinct()
    div = division_from_text("codigo")
    return codes.select(
        "fonte", "codigo", div.alias("divisao"),
        sector(div, JOBS_RULES).alias("setor_empregos"),
        sector(div, REGISTRY_RULES).alias("setor_registro"),
        sector_overwrite(div).alias("setor_sobrescrito"),
    )


def education_jobs(escolaridade: DataFrame) -> DataFrame:
    """Jobs by municipality, year and education level, the two era code columns merged
    (the 1985-2005 code wins when present) and rows with any null key dropped."""
    keys = ["ano", "sigla_uf", "id_municipio", "municipio_nome", "escolaridade"]
    df = escolaridade.select(
        F.col("ano").cast("int").alias("ano"), "sigla_uf", "id_municipio", "municipio_nome",
        F.coalesce("grau_instrucao_1985_2005", "grau_instrucao_apos_2005").alias("escolaridade"),
        "total_vinculos",
    ).dropna(subset=keys)
    return df.groupBy(*keys).agg(F.coalesce(F.sum("total_vinculos"), F.lit(0).cast("long")).alias("total_vinculos"))


# ---- jobs over a data folder -------------------------------------------------------------

def jobs_by_sector_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return jobs_by_sector(t.rais_estab, t.mun_dir)


def jobs_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return jobs_extract(t.rais_estab, t.mun_dir)


def population_extract_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return population_extract(t.populacao, t.uf_dir, t.mun_dir)


def sector_jobs_once(spark: SparkSession, folder: str) -> DataFrame:
    """The jobs by sector, written once for plans that need them several times, so that the
    census is read a single time."""
    return reliable_checkpoint(jobs_by_sector_job(spark, folder))


def jobs_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_panel(sector_jobs_once(spark, folder))


def jobs_panel_no_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_panel(sector_jobs_once(spark, folder), with_total=False)


def jobs_panel_from_micro_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_panel_from_micro(Tables(spark, folder).rais_estab)


def jobs_panel_from_micro_filtered_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_panel_from_micro_filtered(Tables(spark, folder).rais_estab)


def jobs_balance_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs_balance_audit(sector_jobs_once(spark, folder))


def sector_presets_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sector_presets(t.rais_estab, t.estabelecimentos)


def education_jobs_job(spark: SparkSession, folder: str) -> DataFrame:
    return education_jobs(Tables(spark, folder).rais_escolaridade)


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

_JOBS_RULES_SQL = """CASE WHEN {d} BETWEEN 1 AND 3 THEN 'Agro' WHEN {d} BETWEEN 5 AND 33 THEN 'Industria'
  WHEN {d} = 84 THEN 'Setor Publico' WHEN {d} BETWEEN 35 AND 99 THEN 'Servicos' ELSE 'Outros' END"""
_DIV_TEXT_SQL = "CASE WHEN regexp_full_match(substr({c}, 1, 2), '[0-9]{{2}}') THEN CAST(substr({c}, 1, 2) AS INTEGER) END"

JOBS_BY_SECTOR_SQL = f"""
WITH s AS (
  SELECT CAST(r.ano AS INTEGER) AS ano, r.id_municipio, d.nome AS nome_municipio,
         {_JOBS_RULES_SQL.format(d=_DIV_TEXT_SQL.format(c='r.cnae_2'))} AS setor,
         r.quantidade_vinculos_ativos AS q
  FROM rais_estab r LEFT JOIN mun_dir d ON r.id_municipio = d.id_municipio
  WHERE r.ano BETWEEN 2016 AND 2024)
SELECT ano, id_municipio, nome_municipio, setor, CAST(COALESCE(SUM(q), 0) AS DOUBLE) AS quantidade_vinculos_ativos
FROM s WHERE setor <> 'Outros' GROUP BY ano, id_municipio, nome_municipio, setor
"""

JOBS_EXTRACT_SQL = """
SELECT CAST(r.ano AS INTEGER) AS ano, r.id_municipio, d.nome AS id_municipio_nome,
       r.quantidade_vinculos_ativos, r.cnae_2
FROM rais_estab r LEFT JOIN (SELECT DISTINCT id_municipio, nome FROM mun_dir) d ON r.id_municipio = d.id_municipio
WHERE r.ano > 2015
"""

POPULATION_EXTRACT_SQL = """
SELECT CAST(p.ano AS INTEGER) AS ano, p.sigla_uf, u.nome AS sigla_uf_nome, p.id_municipio,
       d.nome AS id_municipio_nome, p.populacao
FROM populacao p
LEFT JOIN (SELECT DISTINCT sigla, nome FROM uf_dir) u ON p.sigla_uf = u.sigla
LEFT JOIN (SELECT DISTINCT id_municipio, nome FROM mun_dir) d ON p.id_municipio = d.id_municipio
"""

JOBS_PANEL_SQL = f"""
WITH jbs AS ({JOBS_BY_SECTOR_SQL}),
base AS (SELECT * FROM jbs WHERE id_municipio IS NOT NULL),
cell AS (SELECT id_municipio, setor, ano,
                first(quantidade_vinculos_ativos ORDER BY nome_municipio ASC NULLS LAST) AS q
         FROM base GROUP BY id_municipio, setor, ano),
cells AS (SELECT * FROM cell
          UNION ALL SELECT id_municipio, 'Total', ano, SUM(q) FROM cell GROUP BY id_municipio, ano),
units AS (SELECT id_municipio, MIN(nome_municipio) AS nome_municipio FROM base GROUP BY id_municipio),
g AS (SELECT u.id_municipio, u.nome_municipio, s.setor, y.ano FROM units u
      CROSS JOIN (VALUES ('Agro'), ('Industria'), ('Servicos'), ('Setor Publico'), ('Total')) s(setor)
      CROSS JOIN (SELECT DISTINCT ano FROM base) y)
SELECT g.id_municipio, g.setor, g.ano, COALESCE(c.q, 0.0) AS quantidade_vinculos_ativos, g.nome_municipio,
       CAST(ln(1 + CAST(COALESCE(c.q, 0.0) AS FLOAT)) AS FLOAT) AS log_estoque
FROM g LEFT JOIN cells c ON g.id_municipio = c.id_municipio AND g.setor = c.setor AND g.ano = c.ano
"""

_DIV_NUM_SQL = """CASE WHEN r.cnae_2 IS NULL THEN 0
  WHEN regexp_full_match(r.cnae_2, '[0-9]+') THEN CAST(floor(CAST(r.cnae_2 AS BIGINT) / 1000) AS INTEGER) END"""
_OVERWRITE_SQL = """CASE WHEN {d} BETWEEN 35 AND 99 THEN 'Servicos' WHEN {d} = 84 THEN 'Setor Publico'
  WHEN {d} BETWEEN 5 AND 33 THEN 'Industria' WHEN {d} BETWEEN 1 AND 3 THEN 'Agro' ELSE 'Outros' END"""

JOBS_PANEL_NO_TOTAL_SQL = f"SELECT * FROM ({JOBS_PANEL_SQL}) WHERE setor <> 'Total'"

JOBS_PANEL_FROM_MICRO_SQL = f"""
WITH sums AS (
  SELECT id_municipio, setor, ano, CAST(COALESCE(SUM(q), 0) AS DOUBLE) AS q FROM (
    SELECT r.id_municipio, CAST(r.ano AS INTEGER) AS ano, {_JOBS_RULES_SQL.format(d=_DIV_NUM_SQL)} AS setor,
           r.quantidade_vinculos_ativos AS q
    FROM rais_estab r WHERE r.id_municipio IS NOT NULL) t
  GROUP BY id_municipio, setor, ano),
g AS (SELECT u.id_municipio, s.setor, y.ano FROM (SELECT DISTINCT id_municipio FROM sums) u
      CROSS JOIN (VALUES ('Agro'), ('Industria'), ('Servicos'), ('Setor Publico')) s(setor)
      CROSS JOIN (SELECT DISTINCT ano FROM sums) y)
SELECT g.id_municipio, g.setor, g.ano, COALESCE(c.q, 0.0) AS quantidade_vinculos_ativos,
       ln(1 + COALESCE(c.q, 0.0)) AS log_estoque
FROM g LEFT JOIN sums c ON g.id_municipio = c.id_municipio AND g.setor = c.setor AND g.ano = c.ano
"""

JOBS_PANEL_FROM_MICRO_FILTERED_SQL = f"""
WITH sums AS (
  SELECT id_municipio, setor, ano, CAST(COALESCE(SUM(q), 0) AS DOUBLE) AS q FROM (
    SELECT r.id_municipio, CAST(r.ano AS INTEGER) AS ano, {_OVERWRITE_SQL.format(d=_DIV_NUM_SQL)} AS setor,
           r.quantidade_vinculos_ativos AS q
    FROM rais_estab r WHERE r.id_municipio IS NOT NULL) t
  WHERE setor <> 'Outros' GROUP BY id_municipio, setor, ano),
g AS (SELECT u.id_municipio, s.setor, y.ano FROM (SELECT DISTINCT id_municipio FROM sums) u
      CROSS JOIN (VALUES ('Agro'), ('Industria'), ('Servicos'), ('Setor Publico')) s(setor)
      CROSS JOIN (SELECT DISTINCT ano FROM sums) y)
SELECT g.id_municipio, g.setor, g.ano, COALESCE(c.q, 0.0) AS quantidade_vinculos_ativos,
       CAST(ln(1 + CAST(COALESCE(c.q, 0.0) AS FLOAT)) AS FLOAT) AS log_estoque
FROM g LEFT JOIN sums c ON g.id_municipio = c.id_municipio AND g.setor = c.setor AND g.ano = c.ano
"""

JOBS_BALANCE_AUDIT_SQL = f"""
WITH jbs AS ({JOBS_BY_SECTOR_SQL}),
base AS (SELECT * FROM jbs WHERE id_municipio IS NOT NULL),
cnt AS (SELECT id_municipio, setor, ano, COUNT(*) AS n FROM base GROUP BY id_municipio, setor, ano),
g AS (SELECT u.id_municipio, s.setor, y.ano FROM (SELECT DISTINCT id_municipio FROM base) u
      CROSS JOIN (VALUES ('Agro'), ('Industria'), ('Servicos'), ('Setor Publico')) s(setor)
      CROSS JOIN (SELECT DISTINCT ano FROM base) y)
SELECT g.id_municipio, g.setor, g.ano, CASE WHEN c.n IS NULL THEN 'missing' ELSE 'duplicate' END AS problema,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS n_linhas
FROM g LEFT JOIN cnt c ON g.id_municipio = c.id_municipio AND g.setor = c.setor AND g.ano = c.ano
WHERE c.n IS NULL OR c.n > 1
"""

SECTOR_PRESETS_SQL = f"""
WITH codes AS (SELECT DISTINCT 'rais' AS fonte, cnae_2 AS codigo FROM rais_estab
               UNION SELECT DISTINCT 'registro', cnae_fiscal_principal FROM estabelecimentos),
d AS (SELECT fonte, codigo, {_DIV_TEXT_SQL.format(c='codigo')} AS divisao FROM codes)
SELECT fonte, codigo, divisao, {_JOBS_RULES_SQL.format(d='divisao')} AS setor_empregos,
       CASE WHEN divisao BETWEEN 1 AND 3 THEN 'Agro' WHEN divisao BETWEEN 5 AND 33 THEN 'Industria'
            WHEN divisao = 84 THEN 'Setor Publico' ELSE 'Servicos' END AS setor_registro,
       {_OVERWRITE_SQL.format(d='divisao')} AS setor_sobrescrito
FROM d
"""

EDUCATION_JOBS_SQL = """
SELECT CAST(ano AS INTEGER) AS ano, sigla_uf, id_municipio, municipio_nome,
       COALESCE(grau_instrucao_1985_2005, grau_instrucao_apos_2005) AS escolaridade,
       CAST(COALESCE(SUM(total_vinculos), 0) AS BIGINT) AS total_vinculos
FROM rais_escolaridade
WHERE ano IS NOT NULL AND sigla_uf IS NOT NULL AND id_municipio IS NOT NULL AND municipio_nome IS NOT NULL
  AND COALESCE(grau_instrucao_1985_2005, grau_instrucao_apos_2005) IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""
