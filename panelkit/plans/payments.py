"""Instant-payment reports: landed responses to monthly rows, gaps, early adoption
intensity, population snapshot, treatment arms, annual totals and landing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import capped_ratio, month_keys, normalize_id, to_number
from panelkit.operators.ranking import extreme_arm, global_rank
from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

# Fields of one monthly municipality record of the payment service, in delivery order.
PAYMENT_FIELDS = [
    ("AnoMes", T.IntegerType()), ("Municipio_Ibge", T.LongType()), ("Municipio", T.StringType()),
    ("Estado_Ibge", T.LongType()), ("Estado", T.StringType()), ("Sigla_Regiao", T.StringType()),
    ("Regiao", T.StringType()), ("VL_PagadorPF", T.DoubleType()), ("QT_PagadorPF", T.LongType()),
    ("VL_PagadorPJ", T.DoubleType()), ("QT_PagadorPJ", T.LongType()), ("VL_RecebedorPF", T.DoubleType()),
    ("QT_RecebedorPF", T.LongType()), ("VL_RecebedorPJ", T.DoubleType()), ("QT_RecebedorPJ", T.LongType()),
    ("QT_PES_PagadorPF", T.LongType()), ("QT_PES_PagadorPJ", T.LongType()), ("QT_PES_RecebedorPF", T.LongType()),
    ("QT_PES_RecebedorPJ", T.LongType()),
]
PAYMENT_ELEMENT = T.StructType([T.StructField(n, t, True) for n, t in PAYMENT_FIELDS])
# One landed response: the month asked for, when it landed, and the records (null on failure).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data_base", T.StringType(), True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("value", T.ArrayType(PAYMENT_ELEMENT), True),
])
# The service's first month and the last month of the study window.
LAUNCH_MONTH, LAST_MONTH = 202011, 202412
TREATMENT_YEAR_POPULATION = 2020
ARMS = {"treat_tercil": 3, "treat_quartil": 4, "treat_quintil": 5}


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses read with the explicit envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def latest_landings(envelope: DataFrame, body: str = "value") -> DataFrame:
    """Per requested month only the responses with the greatest landing time, responses with
    an identical ``body`` counted once.  The month maxima are one row per month, and the semi join
    keeps the (large) response rows where they are."""
    latest = envelope.groupBy("data_base").agg(F.max("fetched_at").alias("fetched_at"))
    kept = envelope.join(latest, ["data_base", "fetched_at"], "left_semi")
    return kept.dropDuplicates(["data_base", "fetched_at", body])


def payment_rows(envelope: DataFrame) -> DataFrame:
    """One row per record of each month's latest landing; failed or empty responses give
    no rows."""
    return latest_landings(envelope).select(F.inline("value")).select(*[n for n, _ in PAYMENT_FIELDS])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``value``, the records of each raw response text (``corpo``).

    It is null for a null text, for one that isn't a single JSON document and for an object without
    a ``value`` array.  Whole numbers may be written with a fraction of zero."""
    whole = (T.IntegerType(), T.LongType())
    loose = T.StructType([T.StructField(n, T.DecimalType(38, 6) if t in whole else t) for n, t in PAYMENT_FIELDS])
    # The text is read inside another object, whose last field is only reached if nothing follows the document.
    outer = T.StructType([T.StructField("body", T.StructType([T.StructField("value", T.ArrayType(loose))])), T.StructField("whole", T.BooleanType())])
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = responses.withColumn("value", F.from_json(F.concat(F.lit('{"body":'), "corpo", F.lit(',"whole":true}')), outer, strict))
    return parsed.withColumn("value", F.when(F.col("value.whole"), F.col("value.body.value").cast(T.ArrayType(PAYMENT_ELEMENT))))


def payment_rows_from_json(responses: DataFrame) -> DataFrame:
    """One row per record of each month's latest landing, from raw response texts (``corpo``).

    Texts without records (see :func:`parse_responses`) give no rows; fields that a record lacks are
    null and fields it has besides are ignored."""
    return parse_responses(latest_landings(responses, "corpo")).select(F.inline("value"))


def payment_month_gaps(rows: DataFrame, first: int = LAUNCH_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """(unit, month) pairs of the study window with no payment row for that unit."""
    have = rows.where(F.col("Municipio_Ibge").isNotNull()).select("Municipio_Ibge", "AnoMes").distinct()
    units = have.select("Municipio_Ibge").distinct()
    months = units.select("Municipio_Ibge", F.explode(month_keys(first, last)).alias("AnoMes"))
    return months.join(have, ["Municipio_Ibge", "AnoMes"], "left_anti")


def payment_cross_section(rows: DataFrame, first_rows: int = 6) -> DataFrame:
    """Early intensity cross-section: per unit the mean payer transactions over its first
    ``first_rows`` monthly rows (a null takes a slot but is not averaged), then the
    distinct (unit, name, state, intensity) rows with the first month of each.

    The window holds one unit's months (bounded by the calendar); rows without a unit code
    get a null intensity directly, so they never form one hot window partition."""
    known = rows.where(F.col("Municipio_Ibge").isNotNull())
    order = Window.partitionBy("Municipio_Ibge").orderBy("AnoMes", F.col("QT_PagadorPF").asc_nulls_last(), "Municipio", "Estado")
    whole = Window.partitionBy("Municipio_Ibge")
    known = known.withColumn("__rn", F.row_number().over(order)).withColumn(
        "intensidade_pix_bruta", F.avg(F.when(F.col("__rn") <= first_rows, F.col("QT_PagadorPF"))).over(whole)
    ).drop("__rn")
    unknown = rows.where(F.col("Municipio_Ibge").isNull()).withColumn("intensidade_pix_bruta", F.lit(None).cast("double"))
    both = known.unionByName(unknown)
    cs = both.groupBy("Municipio_Ibge", "Municipio", "Estado", "intensidade_pix_bruta").agg(
        F.min("AnoMes").alias("primeiro_mes")
    )
    return cs.withColumn("id_municipio", normalize_id(F.col("Municipio_Ibge").cast("string")))


def early_payment_intensity(rows: DataFrame) -> DataFrame:
    return payment_cross_section(rows).select("Municipio_Ibge", "Municipio", "Estado", "intensidade_pix_bruta", "id_municipio")


def population_snapshot(populacao: DataFrame, year: int = TREATMENT_YEAR_POPULATION) -> DataFrame:
    """Population of one year with the id cleaned to 7-digit text; repeated rows kept."""
    return populacao.where(to_number(F.col("ano").cast("string")) == year).select(
        normalize_id("id_municipio").alias("id_municipio"), F.col("populacao").cast("long").alias("populacao")
    )


def relative_intensity(rows: DataFrame, populacao: DataFrame) -> DataFrame:
    """The payment cross-section with its intensity per head of 2020 population (capped at 1)."""
    joined = payment_cross_section(rows).join(population_snapshot(populacao), "id_municipio", "inner")
    return joined.withColumn("intensidade_relativa", capped_ratio("intensidade_pix_bruta", "populacao"))


def adoption_arms(rows: DataFrame, populacao: DataFrame, checkpoint: bool = True) -> DataFrame:
    """Intensity per head of 2020 population (capped at 1) and tercile, quartile and
    quintile arms from the extreme bins of an exact global rank.

    Ties in intensity go by unit code, then by the first month of the row's name.  The
    per-unit cross-section is checkpointed before ranking, because the rank reads it
    several times (count, split sample, final pass)."""
    joined = relative_intensity(rows, populacao)
    if checkpoint:
        joined = reliable_checkpoint(joined)
    valued = joined.where(F.col("intensidade_relativa").isNotNull()).withColumns({
        "__k1": F.coalesce("Municipio_Ibge", F.lit(-1).cast("long")),
        "__k2": F.coalesce("primeiro_mes", F.lit(0)),
        "__k3": F.coalesce("Municipio", F.lit("")),
        "__k4": F.coalesce("Estado", F.lit("")),
        "__k5": F.coalesce("populacao", F.lit(-1).cast("long")),
    })
    ranked, n = global_rank(valued, ["intensidade_relativa", "__k1", "__k2", "__k3", "__k4", "__k5"], rank_col="__rank")
    ranked = ranked.drop("__k1", "__k2", "__k3", "__k4", "__k5")
    unranked = joined.where(F.col("intensidade_relativa").isNull()).withColumn("__rank", F.lit(None).cast("int"))
    both = ranked.unionByName(unranked)
    n_col = F.lit(n).cast("long")
    arms = {name: extreme_arm(F.col("__rank"), n_col, k) for name, k in ARMS.items()}
    return both.withColumns(arms).select(
        "Municipio_Ibge", "Municipio", "Estado", "intensidade_pix_bruta", "id_municipio", "populacao",
        "intensidade_relativa", *ARMS,
    )


def adoption_summary(arms: DataFrame) -> DataFrame:
    """Row count, maximum relative intensity and quintile arm sizes."""
    return arms.agg(
        F.count(F.lit(1)).alias("n_linhas"),
        F.max("intensidade_relativa").alias("max_intensidade"),
        F.count_if(F.col("treat_quintil") == 1).alias("n_tratados_quintil"),
        F.count_if(F.col("treat_quintil") == 0).alias("n_controles_quintil"),
    )


def adoption_cutpoints_approx(intensities: DataFrame, column: str = "intensidade_relativa", size: int = 1000) -> DataFrame:
    """Approximate k-quantile cut points of relative intensity for k = 3, 4, 5.

    Each task keeps a sketch of at most about ``size`` values a level and the sketches are merged, so nothing
    is sorted or ranked.  Ranks are right to within 1% at the default size; no rows without a value."""
    sketch = intensities.where(F.col(column).isNotNull()).agg(F.count("*").alias("n"), F.kll_sketch_agg_double(column, size).alias("sketch"))
    cuts = [F.struct(F.lit(k).alias("k"), F.lit(j).alias("j"), F.kll_sketch_get_quantile_double("sketch", F.lit(j / k)).alias("corte"))
            for k in (3, 4, 5) for j in range(1, k)]
    return sketch.where("n > 0").select(F.inline(F.array(*cuts)))


def annual_payments(rows: DataFrame) -> DataFrame:
    """Yearly payment count and value per (unit, state), from the monthly rows."""
    df = rows.where(F.col("Municipio_Ibge").isNotNull() & F.col("Estado").isNotNull()).withColumn(
        "ano", F.floor(F.col("AnoMes") / 100).cast("int")
    )
    return df.groupBy(F.col("Municipio_Ibge").alias("MunicipioIBGE"), F.col("Estado").alias("SiglaUF"), "ano").agg(
        F.coalesce(F.sum("QT_PagadorPF"), F.lit(0).cast("long")).alias("Quantidade"),
        F.coalesce(F.sum("VL_PagadorPF"), F.lit(0.0)).alias("Valor"),
    )


def unmatched_payment_units(rows: DataFrame, populacao: DataFrame) -> DataFrame:
    """Cross-section rows whose cleaned id finds no 2020 population row."""
    pop_ids = population_snapshot(populacao).select("id_municipio").distinct()
    return early_payment_intensity(rows).join(pop_ids, "id_municipio", "left_anti").select(
        "Municipio_Ibge", "Municipio", "Estado", "id_municipio"
    )


def payments_landing_audit(envelope: DataFrame) -> DataFrame:
    """Per requested month: responses, failures, empty answers, distinct landings, the
    latest landing time and the record count of the latest landing."""
    per_month = envelope.groupBy("data_base").agg(
        F.count(F.lit(1)).alias("n_respostas"),
        F.count_if(F.col("value").isNull()).alias("n_falhas"),
        F.count_if(F.col("value").isNotNull() & (F.size("value") == 0)).alias("n_vazias"),
        F.count_distinct("fetched_at").alias("n_coletas"),
        F.max("fetched_at").alias("ultima_coleta"),
    )
    latest_rows = latest_landings(envelope).groupBy("data_base").agg(
        F.sum(F.when(F.col("value").isNull(), F.lit(0)).otherwise(F.size("value"))).cast("long").alias("n_linhas_ultima")
    )
    return per_month.join(latest_rows, "data_base", "left").select(
        "data_base", "n_respostas", "n_falhas", "n_vazias", "n_coletas", "ultima_coleta",
        F.coalesce("n_linhas_ultima", F.lit(0).cast("long")).alias("n_linhas_ultima"),
    )


# ---- jobs over a data folder -------------------------------------------------------------

def payment_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_rows(read_envelopes(spark, Tables(spark, folder).path("pix_envelope")))


def payment_rows_from_json_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_rows_from_json(Tables(spark, folder).pix_json)


def payment_month_gaps_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_month_gaps(payment_rows_job(spark, folder))


def early_payment_intensity_job(spark: SparkSession, folder: str) -> DataFrame:
    return early_payment_intensity(payment_rows_job(spark, folder))


def population_2020_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    return population_snapshot(Tables(spark, folder).populacao)


def adoption_arms_job(spark: SparkSession, folder: str) -> DataFrame:
    return adoption_arms(payment_rows_job(spark, folder), Tables(spark, folder).populacao)


def adoption_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return adoption_summary(adoption_arms_job(spark, folder))


def adoption_cutpoints_approx_job(spark: SparkSession, folder: str) -> DataFrame:
    return adoption_cutpoints_approx(relative_intensity(payment_rows_job(spark, folder), Tables(spark, folder).populacao))


def annual_payments_job(spark: SparkSession, folder: str) -> DataFrame:
    return annual_payments(payment_rows_job(spark, folder))


def unmatched_payment_units_job(spark: SparkSession, folder: str) -> DataFrame:
    return unmatched_payment_units(payment_rows_job(spark, folder), Tables(spark, folder).populacao)


def payments_landing_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return payments_landing_audit(read_envelopes(spark, Tables(spark, folder).path("pix_envelope")))


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

PAYMENT_ROWS_SQL = """
WITH latest AS (SELECT data_base, max(fetched_at) AS f FROM pix_envelope GROUP BY data_base),
kept AS (SELECT DISTINCT e.data_base, e.fetched_at, e.value FROM pix_envelope e
         JOIN latest l ON e.data_base = l.data_base AND e.fetched_at = l.f),
el AS (SELECT unnest(value) AS u FROM kept)
SELECT u.AnoMes, u.Municipio_Ibge, u.Municipio, u.Estado_Ibge, u.Estado, u.Sigla_Regiao, u.Regiao,
       u.VL_PagadorPF, u.QT_PagadorPF, u.VL_PagadorPJ, u.QT_PagadorPJ, u.VL_RecebedorPF, u.QT_RecebedorPF,
       u.VL_RecebedorPJ, u.QT_RecebedorPJ, u.QT_PES_PagadorPF, u.QT_PES_PagadorPJ, u.QT_PES_RecebedorPF,
       u.QT_PES_RecebedorPJ
FROM el
"""

PAYMENT_MONTH_GAPS_SQL = f"""
WITH pr AS ({PAYMENT_ROWS_SQL}),
months AS (SELECT CAST(strftime(d, '%Y%m') AS INTEGER) AS AnoMes
           FROM generate_series(DATE '2020-11-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(d)),
units AS (SELECT DISTINCT Municipio_Ibge FROM pr WHERE Municipio_Ibge IS NOT NULL)
SELECT u.Municipio_Ibge, m.AnoMes FROM units u CROSS JOIN months m
WHERE NOT EXISTS (SELECT 1 FROM pr WHERE pr.Municipio_Ibge = u.Municipio_Ibge AND pr.AnoMes = m.AnoMes)
"""

_ID_SQL = "CASE WHEN TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT) IS NULL THEN '0000000' " \
          "ELSE printf('%07d', TRY_CAST(trunc(TRY_CAST({c} AS DOUBLE)) AS BIGINT)) END"

CROSS_SECTION_SQL = f"""
WITH pr AS ({PAYMENT_ROWS_SQL}),
numbered AS (SELECT *, row_number() OVER (PARTITION BY Municipio_Ibge ORDER BY AnoMes, QT_PagadorPF NULLS LAST,
                                          Municipio, Estado) AS rn FROM pr WHERE Municipio_Ibge IS NOT NULL),
inten AS (SELECT Municipio_Ibge, AVG(CASE WHEN rn <= 6 THEN QT_PagadorPF END) AS i FROM numbered GROUP BY 1),
allrows AS (SELECT pr.*, inten.i AS intensidade_pix_bruta FROM pr LEFT JOIN inten ON pr.Municipio_Ibge = inten.Municipio_Ibge)
SELECT Municipio_Ibge, Municipio, Estado, intensidade_pix_bruta, MIN(AnoMes) AS primeiro_mes,
       {_ID_SQL.format(c='CAST(Municipio_Ibge AS VARCHAR)')} AS id_municipio
FROM allrows GROUP BY Municipio_Ibge, Municipio, Estado, intensidade_pix_bruta
"""

EARLY_PAYMENT_INTENSITY_SQL = f"""
SELECT Municipio_Ibge, Municipio, Estado, intensidade_pix_bruta, id_municipio FROM ({CROSS_SECTION_SQL})
"""

POPULATION_2020_SNAPSHOT_SQL = f"""
SELECT {_ID_SQL.format(c='id_municipio')} AS id_municipio, populacao
FROM populacao WHERE TRY_CAST(CAST(ano AS VARCHAR) AS DOUBLE) = 2020
"""

_P = {k: [(j * (1.0 / k) * 100) / 100 for j in range(1, k)] for k in (3, 4, 5)}


def _bin_sql(k: int) -> str:
    terms = " + ".join(f"CASE WHEN r > 1 + (n - 1) * CAST({p!r} AS DOUBLE) THEN 1 ELSE 0 END" for p in _P[k])
    return f"(1 + {terms})"


def _arm_sql(k: int) -> str:
    b = _bin_sql(k)
    return f"CAST(CASE WHEN r IS NULL OR n <= 1 THEN NULL WHEN {b} = 1 THEN 0 WHEN {b} = {k} THEN 1 END AS INTEGER)"


ADOPTION_ARMS_SQL = f"""
WITH cs AS ({CROSS_SECTION_SQL}),
pop AS ({POPULATION_2020_SNAPSHOT_SQL}),
j AS (SELECT cs.*, pop.populacao,
             CASE WHEN pop.populacao <> 0 THEN LEAST(cs.intensidade_pix_bruta / pop.populacao, 1.0)
                  WHEN pop.populacao = 0 AND cs.intensidade_pix_bruta > 0 THEN 1.0 END AS intensidade_relativa
      FROM cs JOIN pop ON cs.id_municipio = pop.id_municipio),
ranked AS (SELECT *, CASE WHEN intensidade_relativa IS NOT NULL THEN row_number() OVER (
                  ORDER BY intensidade_relativa IS NULL, intensidade_relativa, Municipio_Ibge, primeiro_mes,
                  Municipio, Estado, populacao) END AS r,
                  COUNT(intensidade_relativa) OVER () AS n FROM j)
SELECT Municipio_Ibge, Municipio, Estado, intensidade_pix_bruta, id_municipio, populacao, intensidade_relativa,
       {_arm_sql(3)} AS treat_tercil, {_arm_sql(4)} AS treat_quartil, {_arm_sql(5)} AS treat_quintil
FROM ranked
"""

ADOPTION_SUMMARY_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS n_linhas, MAX(intensidade_relativa) AS max_intensidade,
       CAST(COUNT(*) FILTER (WHERE treat_quintil = 1) AS BIGINT) AS n_tratados_quintil,
       CAST(COUNT(*) FILTER (WHERE treat_quintil = 0) AS BIGINT) AS n_controles_quintil
FROM ({ADOPTION_ARMS_SQL})
"""

ANNUAL_PAYMENTS_SQL = f"""
SELECT Municipio_Ibge AS MunicipioIBGE, Estado AS SiglaUF, CAST(AnoMes // 100 AS INTEGER) AS ano,
       CAST(COALESCE(SUM(QT_PagadorPF), 0) AS BIGINT) AS Quantidade, COALESCE(SUM(VL_PagadorPF), 0.0) AS Valor
FROM ({PAYMENT_ROWS_SQL}) WHERE Municipio_Ibge IS NOT NULL AND Estado IS NOT NULL
GROUP BY 1, 2, 3
"""

UNMATCHED_PAYMENT_UNITS_SQL = f"""
SELECT Municipio_Ibge, Municipio, Estado, id_municipio FROM ({EARLY_PAYMENT_INTENSITY_SQL}) e
WHERE NOT EXISTS (SELECT 1 FROM ({POPULATION_2020_SNAPSHOT_SQL}) p WHERE p.id_municipio = e.id_municipio)
"""

PAYMENTS_LANDING_AUDIT_SQL = """
WITH per AS (SELECT data_base, COUNT(*) AS n_respostas, COUNT(*) FILTER (WHERE value IS NULL) AS n_falhas,
                    COUNT(*) FILTER (WHERE value IS NOT NULL AND len(value) = 0) AS n_vazias,
                    COUNT(DISTINCT fetched_at) AS n_coletas, MAX(fetched_at) AS ultima_coleta
             FROM pix_envelope GROUP BY data_base),
kept AS (SELECT DISTINCT e.data_base, e.fetched_at, e.value FROM pix_envelope e
         JOIN per ON e.data_base = per.data_base AND e.fetched_at = per.ultima_coleta)
SELECT per.data_base, CAST(n_respostas AS BIGINT) AS n_respostas, CAST(n_falhas AS BIGINT) AS n_falhas,
       CAST(n_vazias AS BIGINT) AS n_vazias, CAST(n_coletas AS BIGINT) AS n_coletas, ultima_coleta,
       CAST(COALESCE((SELECT SUM(COALESCE(len(k.value), 0)) FROM kept k WHERE k.data_base = per.data_base), 0) AS BIGINT)
         AS n_linhas_ultima
FROM per
"""
