import os

import pytest
from pyspark.sql import functions as F

from panelkit.plans import registry
from tests.oracle import assert_same, duck

CASES = [
    ("mei_lifespans_job", "MEI_LIFESPANS_SQL"),
    ("mei_establishments_job", "MEI_ESTABLISHMENTS_SQL"),
    ("registry_flows_job", "REGISTRY_FLOWS_SQL"),
    ("registry_panel_job", "REGISTRY_PANEL_SQL"),
    ("registry_panel_opening_balance_job", "REGISTRY_PANEL_OPENING_BALANCE_SQL"),
    ("registry_bad_rows_job", "REGISTRY_BAD_ROWS_SQL"),
    ("simples_bad_dates_job", "SIMPLES_BAD_DATES_SQL"),
    ("mei_lifespans_upsert_job", "MEI_LIFESPANS_UPSERT_SQL"),
    ("mei_panel_with_arms_job", "MEI_PANEL_WITH_ARMS_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_registry_matches_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    df = getattr(registry, job)(spark, folder)
    assert_same(df, duck(folder), getattr(registry, sql), digits=9)


def _golden_inputs(spark):
    simples = spark.createDataFrame(
        [("00000001", "S", "S", "20140310", "", "S", "20140310", "00000000"),
         ("00000002", "S", "S", "20150101", "", "S", "20150101", "20170630"),
         ("00000003", "S", "S", "20180505", "", "S", "20180505", ""),
         ("00000004", "S", "S", "20160101", "", "N", "20160101", "20190101")],
        "cnpj_basico string, opcao_simples string, data_opcao_simples string, data_exclusao_simples string, "
        "x string, opcao_mei string, data_opcao_mei string, data_exclusao_mei string",
    ).drop("x")
    cols = [f"c{i}" for i in range(30)]
    estab_rows = []
    for key, code in [("00000001", "4711302"), ("00000002", "4711302"), ("00000003", "0111301"),
                      ("00000003", "1091102"), ("00000004", "4711302")]:
        row = ["x"] * 30
        row[0], row[11], row[20] = key, code, "7107"
        estab_rows.append(tuple(row))
    estab = spark.createDataFrame(estab_rows, ", ".join(f"{c} string" for c in cols))
    return simples, estab


def test_golden_flows_and_panel(spark):
    simples, estab = _golden_inputs(spark)
    flows = registry.registry_flows(registry.mei_establishments(estab, registry.mei_lifespans(simples)))
    got = {(r.setor, r.ano): r.estoque_mei for r in flows.collect()}
    assert flows.count() == 5
    assert got[("Servicos", 2014)] == 1 and got[("Servicos", 2015)] == 2 and got[("Servicos", 2017)] == 1
    assert got[("Agro", 2018)] == 1 and got[("Industria", 2018)] == 1
    panel = registry.registry_panel(flows)
    assert panel.count() == 45
    p = {(r.setor, r.ano): r for r in panel.collect()}
    assert p[("Servicos", 2016)].estoque_mei == 0 and p[("Servicos", 2017)].estoque_mei == -1
    assert p[("Servicos", 2017)].log_estoque == 0.0
    assert [p[("Total", y)].estoque_mei for y in (2016, 2017, 2018, 2020)] == [0, -1, 1, 1]
    opened = {(r.setor, r.ano): r.estoque_mei for r in registry.registry_panel(flows, opening_balance=True).collect()}
    assert opened[("Servicos", 2016)] == 2 and opened[("Servicos", 2017)] == 1 and opened[("Servicos", 2024)] == 1


def test_lifespan_merge_is_idempotent_and_replaces(spark, scratch):
    simples, _ = _golden_inputs(spark)
    table = os.path.join(scratch, "lifespans")
    first = registry.merge_lifespans(spark, simples, table)
    assert first.count() == 4
    again = registry.merge_lifespans(spark, simples, table)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    later = simples.where(F.col("cnpj_basico") == "00000002").withColumn("data_exclusao_mei", F.lit("20200101"))
    merged = {r.cnpj_basico: r for r in registry.merge_lifespans(spark, later, table).collect()}
    assert len(merged) == 4 and merged[2].ano_fim == 2020 and merged[1].ano_ini == 2014


def test_positional_text_reader(spark, scratch):
    # A made-up Latin-1 line with quoted delimiters, a trailing backslash and doubled quotes.
    path = os.path.join(scratch, "simples.csv")
    with open(path, "wb") as fh:
        fh.write('"00000001";"São;João";"a\\";"x ""y"" z";""\n'.encode("latin-1"))
    from panelkit.sources import read_positional_csv

    df = read_positional_csv(spark, path, {0: "a", 1: "b", 2: "c", 3: "d", 4: "e"}, width=5)
    row = df.collect()[0]
    assert (row.a, row.b, row.c, row.d, row.e) == ("00000001", "São;João", "a\\", 'x "y" z', None)


def test_shards_skip_absent_files(spark, scratch):
    for i in (0, 2):
        with open(os.path.join(scratch, f"Estabelecimentos{i}.csv"), "w", encoding="latin-1") as fh:
            fields = ["x"] * 30
            fields[0], fields[11], fields[20] = f"0000000{i}", "4711302", "7107"
            fh.write(";".join(f'"{f}"' for f in fields) + "\n")
    df = registry.read_establishment_shards(spark, os.path.join(scratch, "Estabelecimentos*.csv"))
    assert sorted(r.cnpj_basico for r in df.collect()) == ["00000000", "00000002"]
