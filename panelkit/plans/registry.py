"""Business register: micro-entrepreneur lifespans, establishments, yearly flows, the
balanced 2016-2024 panel, quarantine lists and the link to payment-adoption arms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import (
    REGISTRY_RULES,
    division_from_text,
    is_calendar_yyyymmdd,
    sector,
    to_number,
    year_of,
)
from panelkit.functions.sectors import SECTORS, TOTAL
from panelkit.operators.panel import add_total, balance, grid, running_sum
from panelkit.session import fresh_path, reliable_checkpoint
from panelkit.sources import Tables, read_positional_csv, read_shards, select_by_position, split_lines
from panelkit.sources.sinks import latest_per_key, upsert_table

# Field positions of the register's headerless layouts that the jobs use.
SIMPLES_LAYOUT = {0: "cnpj_basico", 4: "opcao_mei", 5: "data_opcao_mei", 6: "data_exclusao_mei"}
SIMPLES_WIDTH = 7
ESTABLISHMENT_LAYOUT = {0: "cnpj_basico", 11: "cnae", 20: "mun"}
ESTABLISHMENT_WIDTH = 30
PANEL_YEARS = (2016, 2024)
PANEL_SECTORS = SECTORS + [TOTAL]
# Flags accepted as a current micro-entrepreneur opt-in.
OPT_IN_FLAGS = ("S",)


def split_simples_lines(lines: DataFrame) -> DataFrame:
    """Fields 0, 4, 5 and 6 of tax-regime lines held as Latin-1 bytes in column ``linha``."""
    return split_lines(lines, "linha", SIMPLES_LAYOUT, SIMPLES_WIDTH)


def split_establishment_lines(lines: DataFrame) -> DataFrame:
    """Fields 0, 11 and 20 of establishment lines held as Latin-1 bytes in column ``linha``."""
    return split_lines(lines, "linha", ESTABLISHMENT_LAYOUT, ESTABLISHMENT_WIDTH)


def read_simples_text(spark: SparkSession, path: str) -> DataFrame:
    """Tax-regime file in its delivered text layout (fields 0, 4, 5, 6; ';', Latin-1)."""
    return read_positional_csv(spark, path, SIMPLES_LAYOUT, width=SIMPLES_WIDTH)


def read_establishment_shards(spark: SparkSession, pattern: str) -> DataFrame:
    """Establishment shards in the register layout (fields 0, 11, 20); absent shards of the
    glob are skipped and the present ones are read as one parallel scan."""
    return read_shards(spark, pattern, ESTABLISHMENT_LAYOUT, width=ESTABLISHMENT_WIDTH)


def simples_fields(simples: DataFrame) -> DataFrame:
    """The tax-regime fields: as the text readers name them, else by layout position,
    whatever the stored column names."""
    return simples if simples.columns == list(SIMPLES_LAYOUT.values()) else select_by_position(simples, SIMPLES_LAYOUT)


def establishment_fields(estabelecimentos: DataFrame) -> DataFrame:
    """The establishment fields, found like those of :func:`simples_fields`."""
    if estabelecimentos.columns == list(ESTABLISHMENT_LAYOUT.values()):
        return estabelecimentos
    return select_by_position(estabelecimentos, ESTABLISHMENT_LAYOUT)


def mei_lifespans(simples: DataFrame, flags=OPT_IN_FLAGS) -> DataFrame:
    """Company key with start and end year for rows flagged as current opt-ins.

    Years come from ``YYYYMMDD`` text by integer division (no calendar check; empty or
    unreadable text gives 0).  Repeated rows stay repeated."""
    s = simples_fields(simples)
    return s.where(F.col("opcao_mei").isin(*flags)).select(
        F.col("cnpj_basico").try_cast("long").alias("cnpj_basico"),
        year_of("data_opcao_mei").alias("ano_ini"),
        year_of("data_exclusao_mei").alias("ano_fim"),
    )


def mei_establishments(estabelecimentos: DataFrame, lifespans: DataFrame) -> DataFrame:
    """Establishments of opted-in companies with municipality, sector and lifespan.

    A shuffle (or adaptive broadcast) inner join on the integer company key; nothing is
    forced to broadcast, since both sides grow with the register."""
    e = establishment_fields(estabelecimentos).select(
        F.col("cnpj_basico").try_cast("long").alias("cnpj_basico"),
        F.col("cnae"),
        to_number("mun").try_cast("long").alias("mun"),
    )
    joined = e.join(lifespans, "cnpj_basico", "inner")
    return joined.select(
        "cnpj_basico", "cnae", "mun",
        sector(division_from_text(F.coalesce("cnae", F.lit("00"))), REGISTRY_RULES).alias("setor"),
        "ano_ini", "ano_fim",
    )


def registry_flows(establishments: DataFrame) -> DataFrame:
    """Sparse yearly entries, exits and running stock per (municipality, sector).

    Each establishment yields two events (its entry and exit year) through one generator,
    years above 1900 are kept, and a single aggregate counts both, so entries and exits
    need no outer join.  The stock is a running sum within (mun, setor)."""
    events = establishments.where(F.col("mun").isNotNull()).select(
        "mun", "setor",
        F.inline(F.array(
            F.struct(F.col("ano_ini").alias("ano"), F.lit(1).alias("e"), F.lit(0).alias("s")),
            F.struct(F.col("ano_fim").alias("ano"), F.lit(0).alias("e"), F.lit(1).alias("s")),
        )),
    ).where(F.col("ano") > 1900)
    flows = events.groupBy("mun", "setor", "ano").agg(
        F.sum("e").cast("long").alias("entradas"), F.sum("s").cast("long").alias("saidas")
    )
    flows = running_sum(flows, ["mun", "setor"], "ano", F.col("entradas") - F.col("saidas"), "estoque_mei")
    return flows.select("mun", "setor", F.col("ano").cast("int").alias("ano"), "entradas", "saidas",
                        F.col("estoque_mei").cast("long").alias("estoque_mei"))


def registry_panel(flows: DataFrame, years: tuple[int, int] = PANEL_YEARS, opening_balance: bool = False) -> DataFrame:
    """Balanced mun x five sectors (Total included) x fixed years panel.

    Flows outside the window are dropped and the stock is recomputed from the first year,
    so by default it is the net change since then (it may be negative); with
    ``opening_balance=True`` the stock carries in all earlier flows.  Every municipality of
    the flow table gets the full grid, even one whose flows all precede the window.
    ``log_estoque = ln(1 + max(stock, 0))``."""
    first, last = years
    totals = add_total(flows, ["mun", "ano"], "setor", ["entradas", "saidas"], TOTAL)
    units = flows.select("mun").distinct()
    skeleton = grid(units, {"setor": PANEL_SECTORS, "ano": list(range(first, last + 1))})
    window_flows = totals.where(F.col("ano").between(first, last))
    panel = balance(skeleton, window_flows, ["mun", "setor", "ano"], {"entradas": 0, "saidas": 0})
    panel = running_sum(panel, ["mun", "setor"], "ano", F.col("entradas") - F.col("saidas"), "estoque_mei")
    if opening_balance:
        opening = totals.where(F.col("ano") < first).groupBy("mun", "setor").agg(
            F.sum(F.col("entradas") - F.col("saidas")).alias("__open")
        )
        panel = panel.join(opening, ["mun", "setor"], "left").withColumn(
            "estoque_mei", F.col("estoque_mei") + F.coalesce("__open", F.lit(0))
        ).drop("__open")
    stock = F.col("estoque_mei")
    return panel.select(
        "mun", "setor", F.col("ano").cast("int").alias("ano"),
        F.col("entradas").cast("long").alias("entradas"), F.col("saidas").cast("long").alias("saidas"),
        stock.cast("long").alias("estoque_mei"),
        F.log1p(F.when(stock > 0, stock).otherwise(F.lit(0)).cast("double")).alias("log_estoque"),
    )


def registry_bad_rows(estabelecimentos: DataFrame) -> DataFrame:
    """One row per establishment row and unusable field: company key not 8 ASCII digits,
    main activity not 7 ASCII digits, municipality null or not 1-9 ASCII digits."""
    checks = [
        ("cnpj_basico", F.coalesce(F.col("cnpj_basico").rlike(r"^[0-9]{8}\z"), F.lit(False))),
        ("cnae_fiscal_principal", F.coalesce(F.col("cnae_fiscal_principal").rlike(r"^[0-9]{7}\z"), F.lit(False))),
        ("municipio", F.coalesce(F.col("municipio").rlike(r"^[0-9]{1,9}\z"), F.lit(False))),
    ]
    failures = F.array(*[
        F.when(~ok, F.struct(F.lit(name).alias("campo"), F.col(name).alias("valor"))) for name, ok in checks
    ])
    return estabelecimentos.select(
        "cnpj_basico", "cnpj_ordem", "cnpj_dv", F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f")
    ).select("cnpj_basico", "cnpj_ordem", "cnpj_dv", "f.campo", "f.valor")


def simples_bad_dates(simples: DataFrame) -> DataFrame:
    """Tax-regime rows whose opt-in start or end date is neither ``00000000`` nor a real
    calendar date, one row per bad field."""
    fields = ["data_opcao_mei", "data_exclusao_mei"]
    failures = F.array(*[
        F.when(~(F.coalesce(F.col(c) == "00000000", F.lit(False)) | is_calendar_yyyymmdd(c)),
               F.struct(F.lit(c).alias("campo"), F.col(c).alias("valor")))
        for c in fields
    ])
    return simples.select(
        F.col("cnpj_basico").cast("string").alias("cnpj_basico"), "opcao_mei",
        F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"),
    ).select("cnpj_basico", "opcao_mei", "f.campo", "f.valor")


def lifespan_release(simples: DataFrame) -> DataFrame:
    """One keyed lifespan row per company of a tax-regime release, whatever the flag; of
    differing rows of a key the greatest (start, end, flag) text wins."""
    s = simples_fields(simples).withColumn("cnpj_basico", F.col("cnpj_basico").try_cast("long")).where(
        F.col("cnpj_basico").isNotNull()
    )
    best = latest_per_key(
        s.select("cnpj_basico", "data_opcao_mei", "data_exclusao_mei", "opcao_mei"),
        ["cnpj_basico"], ["data_opcao_mei", "data_exclusao_mei", "opcao_mei"],
    )
    return best.select(
        "cnpj_basico", "opcao_mei", "data_opcao_mei", "data_exclusao_mei",
        year_of("data_opcao_mei").alias("ano_ini"), year_of("data_exclusao_mei").alias("ano_fim"),
    )


def merge_lifespans(spark: SparkSession, simples: DataFrame, table_path: str) -> DataFrame:
    """Merge a release into the keyed lifespan table at ``table_path`` (new companies are
    inserted, existing ones replaced, others kept); re-running a release changes nothing."""
    return upsert_table(spark, lifespan_release(simples), table_path, ["cnpj_basico"])


def register_crosswalk(mun_dir: DataFrame) -> DataFrame:
    """Register municipality code -> standard id, only codes that map to exactly one id."""
    pairs = mun_dir.select("id_municipio_rf", "id_municipio").distinct()
    return pairs.groupBy("id_municipio_rf").agg(
        F.count(F.lit(1)).alias("__n"), F.min("id_municipio").alias("id_municipio")
    ).where(F.col("__n") == 1).select(F.col("id_municipio_rf").alias("mun"), "id_municipio")


def unit_cohorts(arms: DataFrame, arm: str = "treat_quintil", adoption_year: int = 2021) -> DataFrame:
    """Adoption cohort per id: ``adoption_year`` for arm 1, 0 (never treated) for arm 0,
    only ids with exactly one distinct non-null arm value."""
    per_id = arms.where(F.col(arm).isNotNull()).groupBy("id_municipio").agg(
        F.count_distinct(arm).alias("__n"), F.max(arm).alias(arm)
    ).where(F.col("__n") == 1)
    return per_id.select(
        "id_municipio", F.col(arm).cast("int").alias(arm),
        F.when(F.col(arm) == 1, F.lit(adoption_year)).otherwise(F.lit(0)).cast("int").alias("ano_tratamento"),
    )


def mei_panel_with_arms(panel: DataFrame, mun_dir: DataFrame, arms: DataFrame) -> DataFrame:
    """Register panel linked to the standard id through the directory crosswalk and to the
    quintile adoption arm (cohort 2021 treated, 0 never treated)."""
    linked = panel.join(register_crosswalk(mun_dir), "mun", "inner").join(unit_cohorts(arms), "id_municipio", "inner")
    return linked.select("mun", "id_municipio", "setor", "ano", "entradas", "saidas", "estoque_mei", "log_estoque",
                         "treat_quintil", "ano_tratamento")


# ---- jobs over a data folder -------------------------------------------------------------

def mei_lifespans_job(spark: SparkSession, folder: str) -> DataFrame:
    return mei_lifespans(Tables(spark, folder).simples)


def mei_establishments_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return mei_establishments(t.estabelecimentos, mei_lifespans(t.simples))


def registry_flows_job(spark: SparkSession, folder: str) -> DataFrame:
    return registry_flows(mei_establishments_job(spark, folder))


def registry_flows_from_files(spark: SparkSession, simples_path: str, establishment_pattern: str) -> DataFrame:
    """Flows from the register's text files: one tax-regime file and every establishment file
    that matches the pattern."""
    lifespans = mei_lifespans(read_simples_text(spark, simples_path))
    return registry_flows(mei_establishments(read_establishment_shards(spark, establishment_pattern), lifespans))


def registry_flows_from_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Flows from tables that hold the lines of the register's text files."""
    t = Tables(spark, folder)
    lifespans = mei_lifespans(split_simples_lines(t.simples_text))
    return registry_flows(mei_establishments(split_establishment_lines(t.estabelecimentos_text), lifespans))


def flows_once(spark: SparkSession, folder: str) -> DataFrame:
    """The flows, written once for panels that take units, totals and cells from them, so that
    the register is read a single time."""
    return reliable_checkpoint(registry_flows_job(spark, folder))


def registry_panel_job(spark: SparkSession, folder: str) -> DataFrame:
    return registry_panel(flows_once(spark, folder))


def registry_panel_opening_balance_job(spark: SparkSession, folder: str) -> DataFrame:
    return registry_panel(flows_once(spark, folder), opening_balance=True)


def registry_bad_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return registry_bad_rows(Tables(spark, folder).estabelecimentos)


def simples_bad_dates_job(spark: SparkSession, folder: str) -> DataFrame:
    return simples_bad_dates(Tables(spark, folder).simples)


def mei_lifespans_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """The release merged into a fresh lifespan table."""
    return merge_lifespans(spark, Tables(spark, folder).simples, fresh_path(spark, "lifespans"))


def mei_panel_with_arms_job(spark: SparkSession, folder: str) -> DataFrame:
    from panelkit.plans.payments import adoption_arms_job

    t = Tables(spark, folder)
    return mei_panel_with_arms(registry_panel_job(spark, folder), t.mun_dir, adoption_arms_job(spark, folder))


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

_YEAR_SQL = "CAST(floor(COALESCE(TRY_CAST({c} AS DOUBLE), 0) / 10000) AS INTEGER)"

MEI_LIFESPANS_SQL = f"""
SELECT TRY_CAST(cnpj_basico AS BIGINT) AS cnpj_basico, {_YEAR_SQL.format(c='data_opcao_mei')} AS ano_ini,
       {_YEAR_SQL.format(c='data_exclusao_mei')} AS ano_fim
FROM simples WHERE opcao_mei = 'S'
"""

MEI_ESTABLISHMENTS_SQL = f"""
WITH l AS ({MEI_LIFESPANS_SQL}),
e AS (SELECT TRY_CAST(cnpj_basico AS BIGINT) AS cnpj_basico, cnae_fiscal_principal AS cnae,
             TRY_CAST(TRY_CAST(municipio AS DOUBLE) AS BIGINT) AS mun,
             CASE WHEN regexp_full_match(substr(COALESCE(cnae_fiscal_principal, '00'), 1, 2), '[0-9]{{2}}')
                  THEN CAST(substr(COALESCE(cnae_fiscal_principal, '00'), 1, 2) AS INTEGER) END AS d
      FROM estabelecimentos)
SELECT e.cnpj_basico, e.cnae, e.mun,
       CASE WHEN d BETWEEN 1 AND 3 THEN 'Agro' WHEN d BETWEEN 5 AND 33 THEN 'Industria'
            WHEN d = 84 THEN 'Setor Publico' ELSE 'Servicos' END AS setor,
       l.ano_ini, l.ano_fim
FROM e JOIN l ON e.cnpj_basico = l.cnpj_basico
"""

_FLOW_CELLS_SQL = f"""
WITH me AS ({MEI_ESTABLISHMENTS_SQL}),
ev AS (SELECT mun, setor, ano_ini AS ano, 1 AS e, 0 AS s FROM me WHERE mun IS NOT NULL AND ano_ini > 1900
       UNION ALL SELECT mun, setor, ano_fim, 0, 1 FROM me WHERE mun IS NOT NULL AND ano_fim > 1900)
SELECT mun, setor, CAST(ano AS INTEGER) AS ano, CAST(SUM(e) AS BIGINT) AS entradas, CAST(SUM(s) AS BIGINT) AS saidas
FROM ev GROUP BY mun, setor, ano
"""

REGISTRY_FLOWS_SQL = f"""
SELECT mun, setor, ano, entradas, saidas,
       CAST(SUM(entradas - saidas) OVER (PARTITION BY mun, setor ORDER BY ano
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS estoque_mei
FROM ({_FLOW_CELLS_SQL})
"""


def _registry_panel_sql(opening: bool) -> str:
    open_join = """LEFT JOIN (SELECT mun, setor, SUM(entradas - saidas) AS o FROM t WHERE ano < 2016 GROUP BY mun, setor) ob
         ON g.mun = ob.mun AND g.setor = ob.setor""" if opening else ""
    open_term = " + COALESCE(ob.o, 0)" if opening else ""
    return f"""
WITH f AS ({_FLOW_CELLS_SQL}),
t AS (SELECT mun, setor, ano, entradas, saidas FROM f
      UNION ALL SELECT mun, 'Total', ano, SUM(entradas), SUM(saidas) FROM f GROUP BY mun, ano),
g AS (SELECT u.mun, s.setor, CAST(y.ano AS INTEGER) AS ano FROM (SELECT DISTINCT mun FROM f) u
      CROSS JOIN (VALUES ('Agro'), ('Industria'), ('Servicos'), ('Setor Publico'), ('Total')) s(setor)
      CROSS JOIN range(2016, 2025) y(ano)),
p AS (SELECT g.mun, g.setor, g.ano, COALESCE(t.entradas, 0) AS entradas, COALESCE(t.saidas, 0) AS saidas,
             0{open_term} AS o FROM g LEFT JOIN t ON g.mun = t.mun AND g.setor = t.setor AND g.ano = t.ano {open_join}),
q AS (SELECT mun, setor, ano, entradas, saidas,
             o + SUM(entradas - saidas) OVER (PARTITION BY mun, setor ORDER BY ano
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stock FROM p)
SELECT mun, setor, ano, CAST(entradas AS BIGINT) AS entradas, CAST(saidas AS BIGINT) AS saidas,
       CAST(stock AS BIGINT) AS estoque_mei, ln(1 + GREATEST(stock, 0)) AS log_estoque
FROM q
"""


REGISTRY_PANEL_SQL = _registry_panel_sql(False)
REGISTRY_PANEL_OPENING_BALANCE_SQL = _registry_panel_sql(True)

REGISTRY_BAD_ROWS_SQL = """
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'cnpj_basico' AS campo, cnpj_basico AS valor FROM estabelecimentos
 WHERE NOT COALESCE(regexp_full_match(cnpj_basico, '[0-9]{8}'), false)
UNION ALL
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'cnae_fiscal_principal', cnae_fiscal_principal FROM estabelecimentos
 WHERE NOT COALESCE(regexp_full_match(cnae_fiscal_principal, '[0-9]{7}'), false)
UNION ALL
SELECT cnpj_basico, cnpj_ordem, cnpj_dv, 'municipio', municipio FROM estabelecimentos
 WHERE NOT COALESCE(regexp_full_match(municipio, '[0-9]{1,9}'), false)
"""

_GOOD_DATE_SQL = """COALESCE({c} = '00000000' OR (regexp_full_match({c}, '[0-9]{{8}}')
   AND strftime(try_strptime({c}, '%Y%m%d'), '%Y%m%d') = {c}), false)"""

SIMPLES_BAD_DATES_SQL = f"""
SELECT CAST(cnpj_basico AS VARCHAR) AS cnpj_basico, opcao_mei, 'data_opcao_mei' AS campo, data_opcao_mei AS valor
FROM simples WHERE NOT {_GOOD_DATE_SQL.format(c='data_opcao_mei')}
UNION ALL
SELECT CAST(cnpj_basico AS VARCHAR), opcao_mei, 'data_exclusao_mei', data_exclusao_mei
FROM simples WHERE NOT {_GOOD_DATE_SQL.format(c='data_exclusao_mei')}
"""

MEI_LIFESPANS_UPSERT_SQL = f"""
WITH s AS (SELECT TRY_CAST(cnpj_basico AS BIGINT) AS k, opcao_mei, data_opcao_mei, data_exclusao_mei FROM simples),
b AS (SELECT k, arg_max(struct_pack(a := data_opcao_mei, b := data_exclusao_mei, c := opcao_mei),
                        struct_pack(a := data_opcao_mei, b := data_exclusao_mei, c := opcao_mei)) AS w
      FROM s WHERE k IS NOT NULL GROUP BY k)
SELECT k AS cnpj_basico, w.c AS opcao_mei, w.a AS data_opcao_mei, w.b AS data_exclusao_mei,
       {_YEAR_SQL.format(c='w.a')} AS ano_ini, {_YEAR_SQL.format(c='w.b')} AS ano_fim
FROM b
"""


def _mei_panel_with_arms_sql() -> str:
    from panelkit.plans.payments import ADOPTION_ARMS_SQL

    return f"""
WITH panel AS ({REGISTRY_PANEL_SQL}),
cw AS (SELECT id_municipio_rf AS mun, MIN(id_municipio) AS id_municipio
       FROM (SELECT DISTINCT id_municipio_rf, id_municipio FROM mun_dir) GROUP BY id_municipio_rf HAVING COUNT(*) = 1),
arms AS ({ADOPTION_ARMS_SQL}),
c AS (SELECT id_municipio, MAX(treat_quintil) AS treat_quintil FROM arms WHERE treat_quintil IS NOT NULL
      GROUP BY id_municipio HAVING COUNT(DISTINCT treat_quintil) = 1)
SELECT p.mun, cw.id_municipio, p.setor, p.ano, p.entradas, p.saidas, p.estoque_mei, p.log_estoque,
       CAST(c.treat_quintil AS INTEGER) AS treat_quintil,
       CAST(CASE WHEN c.treat_quintil = 1 THEN 2021 ELSE 0 END AS INTEGER) AS ano_tratamento
FROM panel p JOIN cw ON p.mun = cw.mun JOIN c ON cw.id_municipio = c.id_municipio
"""


MEI_PANEL_WITH_ARMS_SQL = _mei_panel_with_arms_sql()
