"""Continuous ingestion of landed payment responses into a keyed monthly table.

Each micro-batch is flattened (failed or empty responses add nothing), entries without a
municipality code go to a quarantine table, and the rest are merged into the table keyed
by (AnoMes, Municipio_Ibge): the entry with the latest landing time wins, and among equal
landing times the larger payer transaction count (null lowest), then the larger value.
Table, totals and quarantine come into force together, by one commit per batch, so a stop at
any moment and the replay that follows change nothing; the stream's own checkpoint records
which files were processed, so nothing is lost or read twice.

Per-state monthly totals are kept beside the table.  Both are stored by month, and a batch
replaces the months it has entries for: their totals are taken from the merged entries, so a
revised entry replaces its earlier contribution instead of adding to it.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.payments import ENVELOPE_SCHEMA
from panelkit.session import fresh_path
from panelkit.sources.sinks import read_commit, write_commit
from panelkit.sources.tables import Tables

KEY = ["AnoMes", "Municipio_Ibge"]
STORED = ["AnoMes", "Municipio_Ibge", "Municipio", "Estado_Ibge", "Estado", "QT_PagadorPF", "VL_PagadorPF",
          "QT_PagadorPJ", "VL_PagadorPJ", "fetched_at"]
TOTAL_KEY = ["AnoMes", "Estado_Ibge"]
# Stands for a missing month in the names of stored months.
NO_MONTH = 0


def flatten_responses(responses: DataFrame) -> DataFrame:
    """One row per record of each response with the response's landing time."""
    return responses.select("fetched_at", F.inline("value")).select(*STORED)


def _winner(df: DataFrame) -> DataFrame:
    order = F.struct("fetched_at", "QT_PagadorPF", "VL_PagadorPF",
                     *[F.col(c) for c in STORED if c not in KEY + ["fetched_at", "QT_PagadorPF", "VL_PagadorPF"]])
    best = df.groupBy(*KEY).agg(F.max(F.struct(order.alias("o"), *[F.col(c).alias(f"v_{c}") for c in STORED
                                                                     if c not in KEY])).alias("b"))
    return best.select(*KEY, *[F.col(f"b.v_{c}").alias(c) for c in STORED if c not in KEY])


def state_month_totals(table: DataFrame) -> DataFrame:
    """Per (month, state): stored rows and payer transaction count and value."""
    return table.groupBy(*TOTAL_KEY).agg(
        F.count(F.lit(1)).alias("n_municipios"),
        F.coalesce(F.sum("QT_PagadorPF"), F.lit(0).cast("long")).alias("qt_pagador_pf"),
        F.coalesce(F.sum("VL_PagadorPF"), F.lit(0.0)).alias("vl_pagador_pf"),
    )


def read_part(spark: SparkSession, target: str, part: str, months: Sequence[int] | None = None) -> DataFrame | None:
    """The committed ``table``, ``totals`` or ``quarantine`` of an ingestion, all of it or the given
    months only; None if there is nothing."""
    stored = json.loads(read_commit(spark, target) or "{}").get(part, {})
    found = [folder for month, folder in stored.items() if months is None or int(month) in months]
    return spark.read.parquet(*[os.path.join(target, part, folder) for folder in found]) if found else None


def upsert_payment_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge one micro-batch of landed responses into the keyed table and its totals.

    Only the months that the batch has entries for are read and written.  Their new folders, in table
    and totals, come into force together with the quarantine, by one commit that also holds the
    batch's number.  A batch that was committed before is skipped; one that stopped before its commit
    leaves nothing that counts."""
    spark = batch.sparkSession
    commit = json.loads(read_commit(spark, target) or '{"batch": -1}')
    if batch_id <= commit["batch"]:
        return
    rows = flatten_responses(batch)
    unknown, known = rows.where("Municipio_Ibge is null"), rows.where("Municipio_Ibge is not null")
    if not unknown.isEmpty():
        version = uuid.uuid4().hex
        unknown.write.parquet(os.path.join(target, "quarantine", version))
        commit["quarantine"] = commit.get("quarantine", {}) | {str(batch_id): version}
    month = F.coalesce(F.col("AnoMes").cast("bigint"), F.lit(NO_MONTH))
    months = [row.month for row in known.select(month.alias("month")).distinct().collect()]

    def write(part: str, df: DataFrame) -> None:
        version = uuid.uuid4().hex
        dealt = df.withColumn("month", month).hint("rebalance", "month")
        dealt.write.partitionBy("month").parquet(os.path.join(target, part, version))
        commit[part] = commit.get(part, {}) | {str(m): f"{version}/month={m}" for m in months}

    if months:
        current = read_part(spark, target, "table", months)
        write("table", _winner(known if current is None else known.unionByName(current)).select(*STORED))
        merged = spark.read.parquet(*[os.path.join(target, "table", commit["table"][str(m)]) for m in months])
        write("totals", state_month_totals(merged))
    write_commit(spark, target, json.dumps(commit | {"batch": batch_id}))


def run_payment_stream(spark: SparkSession, source: str, target: str, files_per_trigger: int = 100) -> None:
    """Ingest every landed response file under ``source`` with an available-now trigger.
    Running it again over the same ``target`` resumes from the stream checkpoint."""
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: upsert_payment_batch(df, batch_id, target))
             .option("checkpointLocation", os.path.join(target, "_checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_landed(spark: SparkSession, folder: str) -> str:
    """Stream the landed responses of ``folder`` into a fresh target, and return it."""
    target = fresh_path(spark, "payment-stream")
    run_payment_stream(spark, Tables(spark, folder).stream_path("pix_envelope"), target)
    return target


def payments_stream_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses of ``folder`` into a fresh keyed table and return it."""
    table = read_part(spark, ingest_landed(spark, folder), "table")
    if table is None:
        table = flatten_responses(spark.createDataFrame([], ENVELOPE_SCHEMA))
    return table.select(
        F.col("AnoMes").cast("int"), F.col("Municipio_Ibge").cast("long"), "Municipio",
        F.col("Estado_Ibge").cast("long"), "Estado", "QT_PagadorPF", "VL_PagadorPF", "QT_PagadorPJ", "VL_PagadorPJ",
        "fetched_at")


def payments_state_month_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses of ``folder`` and return the per-state monthly totals."""
    totals = read_part(spark, ingest_landed(spark, folder), "totals")
    if totals is None:
        totals = state_month_totals(flatten_responses(spark.createDataFrame([], ENVELOPE_SCHEMA)))
    return totals.select(
        F.col("AnoMes").cast("int"), F.col("Estado_Ibge").cast("long"), F.col("n_municipios").cast("long"),
        F.col("qt_pagador_pf").cast("long"), F.col("vl_pagador_pf").cast("double"))


# ---- reference SQL (DuckDB dialect) over the input tables, used by the tests ------------

PAYMENTS_STREAM_UPSERT_SQL = """
WITH el AS (SELECT fetched_at, unnest(value) AS u FROM pix_envelope),
r AS (SELECT u.AnoMes, u.Municipio_Ibge, u.Municipio, u.Estado_Ibge, u.Estado, u.QT_PagadorPF, u.VL_PagadorPF,
             u.QT_PagadorPJ, u.VL_PagadorPJ, fetched_at FROM el WHERE u.Municipio_Ibge IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY AnoMes, Municipio_Ibge ORDER BY fetched_at DESC,
             QT_PagadorPF DESC NULLS LAST, VL_PagadorPF DESC NULLS LAST, Municipio DESC NULLS LAST,
             Estado_Ibge DESC NULLS LAST, Estado DESC NULLS LAST, QT_PagadorPJ DESC NULLS LAST,
             VL_PagadorPJ DESC NULLS LAST) AS rn FROM r)
SELECT AnoMes, Municipio_Ibge, Municipio, Estado_Ibge, Estado, QT_PagadorPF, VL_PagadorPF, QT_PagadorPJ,
       VL_PagadorPJ, fetched_at FROM ranked WHERE rn = 1
"""

PAYMENTS_STATE_MONTH_STREAM_SQL = f"""
SELECT AnoMes, Estado_Ibge, CAST(COUNT(*) AS BIGINT) AS n_municipios,
       CAST(COALESCE(SUM(QT_PagadorPF), 0) AS BIGINT) AS qt_pagador_pf, COALESCE(SUM(VL_PagadorPF), 0.0) AS vl_pagador_pf
FROM ({PAYMENTS_STREAM_UPSERT_SQL}) GROUP BY AnoMes, Estado_Ibge
"""
