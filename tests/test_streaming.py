import json
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from panelkit.plans.payments import ENVELOPE_SCHEMA
from panelkit.sources.sinks import read_commit
from panelkit.streaming import payments as stream
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("job,sql", [("payments_stream_upsert_job", "PAYMENTS_STREAM_UPSERT_SQL"),
                                     ("payments_state_month_stream_job", "PAYMENTS_STATE_MONTH_STREAM_SQL")])
def test_stream_matches_reference_sql(spark, data_root, job, sql):
    folder = os.path.join(data_root, "odd")
    df = getattr(stream, job)(spark, folder)
    assert_same(df, duck(folder), getattr(stream, sql), digits=9)


def test_stream_resumes(spark, data_root, scratch):
    src = os.path.join(scratch, "landing")
    env = spark.read.parquet(os.path.join(data_root, "odd", "pix_envelope.parquet"))
    first, second = env.where(F.col("data_base") < "202201"), env.where(F.col("data_base") >= "202201")
    first.write.parquet(os.path.join(src, "part=1"))
    target = os.path.join(scratch, "out")
    stream.run_payment_stream(spark, os.path.join(src, "*"), target)
    second.write.parquet(os.path.join(src, "part=2"))
    stream.run_payment_stream(spark, os.path.join(src, "*"), target)
    table = stream.read_part(spark, target, "table")
    once = stream.payments_stream_upsert_job(spark, os.path.join(data_root, "odd"))
    assert same_rows(table.select(*once.columns), once)
    assert same_rows(stream.read_part(spark, target, "totals"), stream.state_month_totals(table))


def same_rows(left, right):
    return sorted(map(str, left.select(*sorted(left.columns)).collect())) == sorted(map(str, right.select(*sorted(left.columns)).collect()))


# Responses made up for the test: a municipality that changes state, and an entry without one.
FIRST = [("202101", 1, [(202101, 10, 1, 5), (202101, None, 1, 7)])]
SECOND = [("202101", 2, [(202101, 10, 2, 6), (202101, 11, 2, 1)])]


def responses(spark, rows):
    entry = "struct<AnoMes:int,Municipio_Ibge:bigint,Estado_Ibge:bigint,QT_PagadorPF:bigint>"
    short = spark.createDataFrame(rows, f"data_base string, at int, value array<{entry}>")
    envelope = spark.createDataFrame([], ENVELOPE_SCHEMA)
    fields = envelope.schema["value"].dataType.elementType.fields
    known = {"AnoMes", "Municipio_Ibge", "Estado_Ibge", "QT_PagadorPF"}
    full = F.transform("value", lambda e: F.struct(*[(e[f.name] if f.name in known else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]))
    return short.select("data_base", F.timestamp_seconds("at").alias("fetched_at"), full.alias("value"))


@pytest.mark.parametrize("writes", [0, 1, 2, 3])
def test_stop_before_the_commit_and_replay(spark, scratch, monkeypatch, writes):
    parts = ("table", "totals", "quarantine")
    for k, rows in enumerate((FIRST, SECOND)):
        stream.upsert_payment_batch(responses(spark, rows), k, f"{scratch}/once")
    done = []
    real = DataFrameWriter.parquet

    def stopping(self, path, *args, **options):
        if len(done) == writes:
            raise InterruptedError
        done.append(path)
        return real(self, path, *args, **options)

    stream.upsert_payment_batch(responses(spark, FIRST), 0, f"{scratch}/stopped")
    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", stopping)
        patch.setattr(stream, "write_commit", lambda *_: (_ for _ in ()).throw(InterruptedError()))
        with pytest.raises(InterruptedError):
            stream.upsert_payment_batch(responses(spark, SECOND), 1, f"{scratch}/stopped")
    for _ in range(2):
        stream.upsert_payment_batch(responses(spark, SECOND), 1, f"{scratch}/stopped")
    for part in parts:
        assert same_rows(stream.read_part(spark, f"{scratch}/stopped", part), stream.read_part(spark, f"{scratch}/once", part))
    totals = {r.Estado_Ibge: r.qt_pagador_pf for r in stream.read_part(spark, f"{scratch}/stopped", "totals").collect()}
    assert totals == {2: 7}


def test_batches_leave_other_months_alone(spark, scratch):
    # Responses made up for the test; the last batch has an entry without a month, twice.
    other, timeless = [("202102", 1, [(202102, 10, 1, 3)])], [(None, 3, [(None, 10, 1, 4)])]
    folders = []
    for k, rows in enumerate((FIRST, other, SECOND, timeless, timeless, [("202101", 9, [])])):
        stream.upsert_payment_batch(responses(spark, rows), k, scratch)
        folders.append(json.loads(read_commit(spark, scratch))["table"])
    assert folders[2]["202102"] == folders[1]["202102"] and folders[2]["202101"] != folders[1]["202101"]
    assert folders[5] == folders[4]
    found = {(r.AnoMes, r.Municipio_Ibge): r.QT_PagadorPF for r in stream.read_part(spark, scratch, "table").collect()}
    assert found == {(202101, 10): 6, (202101, 11): 1, (202102, 10): 3, (None, 10): 4}
    assert stream.read_part(spark, scratch, "table").count() == 4
    assert [r.Municipio_Ibge for r in stream.read_part(spark, scratch, "table", [202102]).collect()] == [10]


def test_nothing_landed(spark, scratch):
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/pix_envelope.parquet")
    assert stream.payments_stream_upsert_job(spark, scratch).count() == 0
    assert stream.payments_state_month_stream_job(spark, scratch).count() == 0
