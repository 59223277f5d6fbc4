"""Register lines, raw responses, monthly requests and guarded writes."""

import csv
import json
import os

import duckdb
import pytest

from panelkit.plans import payments, registry
from panelkit.plans.outputs import write_outputs
from panelkit.sources import write_table
from panelkit.sources.monthly import file_transport, request_months
from tests.oracle import rows_of_spark


def _parsed(spark, folder, name, width):
    """The lines of a table read by Python's csv module, as a table of text columns."""
    lines = duckdb.sql(f"SELECT linha FROM '{folder}/{name}.parquet'").fetchall()
    rows = csv.reader((line.decode("latin-1") for (line,) in lines), delimiter=";", doublequote=True)
    full = [tuple((value or None) for value in row + [""] * (width - len(row))) for row in rows]
    return spark.createDataFrame(full, ", ".join(f"c{i} string" for i in range(width)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flows_from_text_equal_flows_from_tables(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    lifespans = registry.mei_lifespans(_parsed(spark, folder, "simples_text", 7))
    want = registry.registry_flows(registry.mei_establishments(_parsed(spark, folder, "estabelecimentos_text", 30), lifespans))
    got = rows_of_spark(registry.registry_flows_from_text_job(spark, folder))
    assert got and got == rows_of_spark(want)


def test_difficult_lines(spark, scratch):
    # Made-up register lines: separators, doubled quotes and a closing backslash in a name, a short line.
    start = ['"00000001"', '"0001"', '"00"', '"1"']
    names = ['"BAR; E CIA"', '"O ""BOM"" BAR"', '"BAR \\"', '"S\xc3O JO\xc3O"']
    lines = [";".join([*start, name, *['""'] * 6, '"4711302"', *['""'] * 8, '"7107"', *['""'] * 9]) for name in names]
    lines.append(";".join(start))
    table = spark.createDataFrame([(bytearray(line.encode("latin-1")),) for line in lines], "linha binary")
    got = [tuple(r) for r in registry.split_establishment_lines(table).collect()]
    assert got == [("00000001", "4711302", "7107")] * 4 + [("00000001", None, None)]

    with open(os.path.join(scratch, "ESTABELE0"), "w", encoding="latin-1") as file:
        file.write("\n".join(lines))
    with open(os.path.join(scratch, "SIMPLES"), "w", encoding="latin-1") as file:
        file.write('"00000001";"S";"20140310";"00000000";"S";"20140310";"00000000"\n')
    flows = registry.registry_flows_from_files(spark, os.path.join(scratch, "SIMPLES"), os.path.join(scratch, "ESTABELE*"))
    assert [tuple(r) for r in flows.collect()] == [(7107, "Servicos", 2014, 4, 0, 4)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_payment_rows_from_json_equal_a_plain_parse(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    landed = set(duckdb.sql(f"SELECT data_base, epoch_us(fetched_at), corpo FROM '{folder}/pix_json.parquet'").fetchall())
    last = {}
    for month, at, _ in landed:
        last[month] = max(at, last.get(month, at))
    names, want = [name for name, _ in payments.PAYMENT_FIELDS], []
    for month, at, body in landed:
        try:
            records = json.loads(body or "")["value"] if at == last[month] else []
        except (ValueError, KeyError):
            continue
        want += [tuple(record.get(name) for name in names) for record in records]
    got = [tuple(r) for r in payments.payment_rows_from_json_job(spark, folder).collect()]
    assert got and sorted(got, key=repr) == sorted([tuple(float(v) if n.startswith("VL") and v is not None else v for n, v in zip(names, row)) for row in want], key=repr)


def test_bodies_without_records(spark):
    # Made-up responses, some of them broken on purpose.
    bodies = [None, "", "<html>", '{"error": {"code": "503"}}', '{"value": []}', '{"value": null}', '{"value": [{"AnoMes": 2020',
              "{'value': [{'AnoMes': 202012}]}", '{"value": [{"Municipio": "S\\u00c3O", "AnoMes": 202011, "x": [1]}]}']
    rows = spark.createDataFrame([(f"{i:06d}", b) for i, b in enumerate(bodies)], "data_base string, corpo string").selectExpr(
        "data_base", "timestamp '2021-01-01' as fetched_at", "corpo")
    got = payments.payment_rows_from_json(rows).collect()
    assert [(r.AnoMes, r.Municipio, r.Estado) for r in got] == [(202011, "SÃO", None)]


def test_monthly_requests_go_on_after_a_failure(spark, scratch):
    for month in ("202011", "202101"):
        with open(os.path.join(scratch, f"{month}.json"), "w", encoding="utf-8") as file:
            file.write(json.dumps({"value": [{"AnoMes": int(month)}]}))
    landed = request_months(spark, ["202011", "202012", "202101"], file_transport(os.path.join(scratch, "{month}.json")))
    assert {r.data_base: r.corpo is None for r in landed.collect()} == {"202011": False, "202012": True, "202101": False}
    assert sorted(r.AnoMes for r in payments.payment_rows_from_json(landed).collect()) == [202011, 202101]


def test_write_table_counts_rows_and_keeps_old_output(spark, scratch):
    path = os.path.join(scratch, "out")
    assert write_table(spark.range(5), path) == 5
    assert write_table(spark.range(0), path, skip_empty=True) == 0 and spark.read.parquet(path).count() == 5
    assert write_table(spark.range(3), path, skip_empty=True) == 3 and spark.read.parquet(path).count() == 3
    assert write_table(spark.range(0), path) == 0 and spark.read.parquet(path).count() == 0


def test_outputs_are_written_with_their_counts(spark, data_root, scratch):
    names = ["jobs_by_sector", "registry_flows"]
    counts = write_outputs(spark, os.path.join(data_root, "odd"), scratch, names)
    assert counts == {n: spark.read.parquet(os.path.join(scratch, f"{n}.parquet")).count() for n in names} and min(counts.values()) > 0
