"""The annual payment table, kept current from monthly responses.

Two tables partitioned by year stand in the target folder: ``entries`` with the latest entry of every
municipality and month, and ``annual`` with their yearly sums.  A refresh reads and replaces only the years
for which responses came in.  As the latest entry counts, whatever was taken before, refreshes may come in
any order, repeat responses or be run again after a stop.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.payments import LAST_MONTH, LAUNCH_MONTH, parse_responses
from panelkit.session import fresh_path, reliable_checkpoint
from panelkit.sources import Tables
from panelkit.sources.monthly import MonthlyResponses
from panelkit.sources.sinks import replace_partitions, table_exists

KEY = ["ano", "data_base", "Municipio_Ibge"]
RANK = ["fetched_at", "QT_PagadorPF", "VL_PagadorPF"]


def response_entries(responses: DataFrame, first: int = LAUNCH_MONTH, last: int = LAST_MONTH) -> DataFrame:
    """Entries with a municipality and a state, from responses for the months ``first`` to ``last``."""
    month = F.try_to_number("data_base", F.lit("999999")).cast("int")
    asked = responses.where(F.length("data_base") == 6).withColumn("month", month).where(F.col("month").between(first, last))
    rows = parse_responses(asked).select(F.floor(F.col("month") / 100).cast("int").alias("ano"), "data_base", "fetched_at", F.inline("value"))
    return rows.where("Municipio_Ibge is not null and Estado is not null").select(*KEY, *RANK, "Estado")


def latest_entries(entries: DataFrame) -> DataFrame:
    """One entry for each month and municipality: the latest, then the one with more transactions,
    the larger value and the first state in order."""
    first = entries.groupBy(*KEY, *RANK).agg(F.min("Estado").alias("Estado"))
    return first.groupBy(*KEY).agg(F.max(F.struct(*RANK, "Estado")).alias("best")).select(*KEY, "best.*")


def yearly_sums(entries: DataFrame) -> DataFrame:
    """Transactions, value and number of months for each municipality, state and year."""
    return entries.groupBy(F.col("Municipio_Ibge").alias("MunicipioIBGE"), F.col("Estado").alias("SiglaUF"), "ano").agg(
        F.coalesce(F.sum("QT_PagadorPF"), F.lit(0)).alias("Quantidade"), F.coalesce(F.sum("VL_PagadorPF"), F.lit(0.0)).alias("Valor"),
        F.count_distinct("data_base").alias("meses"))


def refresh_annual(responses: DataFrame, target: str) -> DataFrame | None:
    """Take responses (data_base, fetched_at, corpo) into the tables in ``target`` and return the annual
    one; None if no response ever held an entry.  Failed and empty responses change nothing."""
    spark = responses.sparkSession
    stored, annual = os.path.join(target, "entries"), os.path.join(target, "annual")
    new = reliable_checkpoint(latest_entries(response_entries(responses)))
    years = sorted(row.ano for row in new.select("ano").distinct().collect())
    if years:
        if table_exists(spark, stored):
            kept = spark.read.schema(new.schema).parquet(stored).where(F.col("ano").isin(years))
            new = reliable_checkpoint(latest_entries(kept.select(*new.columns).unionByName(new)))
        replace_partitions(new, stored, ["ano"])
        replace_partitions(yearly_sums(new), annual, ["ano"])
    if not table_exists(spark, annual):
        return None
    return spark.read.parquet(annual).select("MunicipioIBGE", "SiglaUF", "ano", "Quantidade", "Valor", "meses")


def refresh_from_service(spark: SparkSession, address: str, target: str, first: int = LAUNCH_MONTH, last: int = LAST_MONTH) -> DataFrame | None:
    """Ask the service at ``address`` (``{month}`` stands for the month) for every month, and take what it answers."""
    spark.dataSource.register(MonthlyResponses)
    asked = spark.read.format("monthly_responses").options(address=address, first=str(first), last=str(last)).load()
    return refresh_annual(reliable_checkpoint(asked), target)


def payments_annual_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """The annual table from all landed response texts, stored by year in a folder of its own."""
    target = fresh_path(spark, "annual")
    table = refresh_annual(Tables(spark, folder).pix_json.select("data_base", "fetched_at", "corpo"), target)
    if table is None:
        return spark.createDataFrame([], "MunicipioIBGE bigint, SiglaUF string, ano int, Quantidade bigint, Valor double, meses bigint")
    return table


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

PAYMENTS_ANNUAL_REFRESH_SQL = """
WITH r AS (SELECT data_base, fetched_at, TRY_CAST(corpo AS JSON) AS j FROM pix_json
           WHERE data_base BETWEEN '202011' AND '202412' AND json_valid(corpo)),
e AS (SELECT data_base, fetched_at, unnest(from_json(json_extract(j, '$.value'), '["JSON"]')) AS v FROM r
      WHERE json_type(j, '$.value') = 'ARRAY'),
f AS (SELECT data_base, fetched_at, TRY_CAST(v->>'Municipio_Ibge' AS BIGINT) AS mun, v->>'Estado' AS uf,
             CAST(TRY_CAST(v->>'QT_PagadorPF' AS DOUBLE) AS BIGINT) AS qt, TRY_CAST(v->>'VL_PagadorPF' AS DOUBLE) AS vl FROM e),
best AS (SELECT * FROM f WHERE mun IS NOT NULL AND uf IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY data_base, mun ORDER BY fetched_at DESC, qt DESC NULLS LAST, vl DESC NULLS LAST, uf) = 1)
SELECT mun AS "MunicipioIBGE", uf AS "SiglaUF", CAST(data_base[1:4] AS INTEGER) AS ano,
       CAST(COALESCE(SUM(qt), 0) AS BIGINT) AS "Quantidade", COALESCE(SUM(vl), 0) AS "Valor", COUNT(*) AS meses
FROM best GROUP BY ALL
"""
