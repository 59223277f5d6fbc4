"""The annual payment table: requests month by month, revisions, and years that stay as they are."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from panelkit.plans import payments
from panelkit.plans.annual import PAYMENTS_ANNUAL_REFRESH_SQL, payments_annual_refresh_job, refresh_annual, refresh_from_service
from panelkit.sources.monthly import MonthlyResponses, month_texts
from panelkit.sources.sinks import replace_partitions
from tests.oracle import assert_same, duck


def body(*entries):
    """A made-up response: entries of (municipality, state, transactions, value)."""
    return json.dumps({"value": [{"Municipio_Ibge": m, "Estado": uf, "QT_PagadorPF": n, "VL_PagadorPF": v} for m, uf, n, v in entries]})


def rows_of(frame):
    return sorted(map(tuple, frame.collect()))


def files_of(folder):
    return {os.path.join(where, name): os.stat(os.path.join(where, name)).st_mtime_ns for where, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_annual_table_equals_its_sql(spark, data_root, size):
    folder = os.path.join(data_root, size)
    assert_same(payments_annual_refresh_job(spark, folder), duck(folder), PAYMENTS_ANNUAL_REFRESH_SQL)


def test_order_and_repeats_do_not_matter(spark, data_root, scratch):
    responses = spark.read.parquet(os.path.join(data_root, "odd", "pix_json.parquet"))
    whole = rows_of(refresh_annual(responses, os.path.join(scratch, "once")))
    target = os.path.join(scratch, "parts")
    for part in (2, 0, 1, 2):
        table = refresh_annual(responses.where(F.crc32(F.concat("data_base", F.col("fetched_at").cast("string")).cast("binary")) % 3 == part), target)
    assert [row[:4] + row[5:] for row in rows_of(table)] == [row[:4] + row[5:] for row in whole]


def test_service_with_a_failed_month_and_a_revision(spark, scratch):
    address, target = os.path.join(scratch, "{month}.json"), os.path.join(scratch, "out")

    def answer(month, *entries):
        with open(address.format(month=month), "w") as file:
            file.write(body(*entries))

    answer("202012", (1, "ACRE", 5, 1.5), (2, None, 9, 9.0))
    answer("202101", (1, "ACRE", 7, 2.0), (3, "BAHIA", None, None))
    first = refresh_from_service(spark, address, target, 202011, 202102)
    assert rows_of(first) == [(1, "ACRE", 2020, 5, 1.5, 1), (1, "ACRE", 2021, 7, 2.0, 1), (3, "BAHIA", 2021, 0, 0.0, 1)]
    before = files_of(os.path.join(target, "annual", "ano=2020"))
    answer("202101", (1, "ACRE", 8, 2.5))
    answer("202102", (1, "ACRE", 1, 1.0))
    second = refresh_from_service(spark, address, target, 202101, 202103)
    assert rows_of(second) == [(1, "ACRE", 2020, 5, 1.5, 1), (1, "ACRE", 2021, 9, 3.5, 2), (3, "BAHIA", 2021, 0, 0.0, 1)]
    assert before and files_of(os.path.join(target, "annual", "ano=2020")) == before
    plan = second.where("ano = 2021")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_responses_without_entries_leave_the_table(spark, scratch):
    frame = spark.createDataFrame([("202101", datetime(2021, 2, 1), None), ("202102", datetime(2021, 3, 1), "<html>"), ("bad", datetime(2021, 3, 1), body((1, "X", 1, 1.0)))],
                                  "data_base string, fetched_at timestamp, corpo string")
    assert refresh_annual(frame, scratch) is None


def test_strict_source_stops_at_a_failed_month(spark, scratch):
    spark.dataSource.register(MonthlyResponses)
    reader = spark.read.format("monthly_responses").options(address=os.path.join(scratch, "{month}"), first="202011", last="202102")
    assert [(r.data_base, r.corpo) for r in reader.load().orderBy("data_base").collect()] == [(m, None) for m in month_texts("202011", "202102")]
    assert reader.load().rdd.getNumPartitions() == 4
    with pytest.raises(Exception, match="No such file"):
        reader.option("on_error", "raise").load().collect()


def test_one_year_is_replaced_alone(spark, scratch):
    path = os.path.join(scratch, "table")
    replace_partitions(spark.createDataFrame([(2020, 1), (2021, 2)], "ano int, n int"), path, ["ano"])
    before = files_of(os.path.join(path, "ano=2020"))
    replace_partitions(spark.createDataFrame([(2021, 3), (2022, 4)], "ano int, n int"), path, ["ano"])
    assert rows_of(spark.read.parquet(path).select("ano", "n")) == [(2020, 1), (2021, 3), (2022, 4)]
    assert files_of(os.path.join(path, "ano=2020")) == before


def test_bodies_that_are_not_one_json_document(spark):
    good = body((1, "ACRE", 5, 1.5))
    texts = [good, good + " <html>", good + good, good + "}", "", None, "[1]", '{"error": "x"}', '{"value": {}}', good.replace(": 5,", ": 12.0,"), f"\n {good}\t"]
    frame = spark.createDataFrame([(f"{k}", datetime(2021, 1, 1), text) for k, text in enumerate(texts)], "data_base string, fetched_at timestamp, corpo string")
    assert sorted(r.QT_PagadorPF for r in payments.payment_rows_from_json(frame).collect()) == [5, 5, 12]
