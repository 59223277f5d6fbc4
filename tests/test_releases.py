"""Changes between register releases, survival curves and lost municipalities, on small made-up rows."""

import os

import pytest
from pyspark.sql import functions as F

from panelkit.plans.releases import register_release_changes
from panelkit.plans.study import STAGES, municipality_attrition, remaining_after_stages
from panelkit.plans.survival import company_municipalities, survival_curve


def lines_of(spark, rows):
    return spark.createDataFrame([(file, ";".join(f'"{v}"' for v in values).encode("latin-1")) for file, values in rows], "arquivo string, linha binary")


def test_changes_between_releases(spark):
    simples = spark.createDataFrame([("01", "S", None), ("01", "S", None), ("02", "N", "x"), ("03", "S", "ção"), ("05", "S", "a"), ("05", "N", "b"), (None, "S", "x")], "cnpj_basico string, opcao string, nota string")
    places = spark.createDataFrame([("01", "0001", "a;b"), ("02", "0001", "c"), ("16", "0001", "d")], "cnpj_basico string, cnpj_ordem string, nome string")
    new_simples = lines_of(spark, [("S", ["01", "S", ""]), ("S", ["02", "S"]), ("S", ["03", "S", "ção"]), ("S", ["04", "S", "n"]), ("S", ["05", "N", "b"]), ("S", ["", "S", "n"])])
    new_places = lines_of(spark, [("E1", ["01", "0001", "a;c"]), ("E1", ["01", "0002", "e"]), ("E2", ["92", "0001", "f"])])
    got = {(r.fonte, r.cnpj_basico, r.cnpj_ordem): (r.mudanca, r.campos) for r in register_release_changes(simples, places, new_simples, new_places).collect()}
    # Company 02's line is cut short, and the file of establishment 16 wasn't delivered.
    assert got == {
        ("simples", "02", None): ("alterada", ["opcao"]), ("simples", "04", None): ("nova", []), ("simples", "05", None): ("alterada", ["opcao", "nota"]),
        ("estabelecimentos", "01", "0001"): ("alterada", ["nome"]), ("estabelecimentos", "01", "0002"): ("nova", []),
        ("estabelecimentos", "02", "0001"): ("removida", []), ("estabelecimentos", "92", "0001"): ("nova", [])}


def test_a_release_equals_itself(spark, data_root):
    t = {name: spark.read.parquet(os.path.join(data_root, "odd", f"{name}.parquet")) for name in ("simples", "estabelecimentos")}

    def as_lines(rows, file):
        fields = [F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"')) for c in rows.columns]
        return rows.select(file.alias("arquivo"), F.encode(F.concat_ws(";", *fields), "ISO-8859-1").alias("linha"))

    lines = as_lines(t["simples"], F.lit("S")), as_lines(t["estabelecimentos"], F.concat(F.lit("E"), F.right("cnpj_basico", F.lit(1))))
    assert register_release_changes(t["simples"], t["estabelecimentos"], *lines).isEmpty()


def test_lines_are_split_and_records_compared_once(spark, capsys):
    loaded = spark.createDataFrame([("01", "0001", "a")], "cnpj_basico string, cnpj_ordem string, nome string")
    simples, lines = loaded.drop("cnpj_ordem"), lines_of(spark, [("E1", ["01", "0001", "b"])])
    register_release_changes(simples, loaded, lines, lines).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_csv(") == 2
    assert not [line for line in plan.splitlines() if "Filter" in line and ("from_csv(" in line or "array_distinct(" in line)]


def test_survival_curve(spark):
    rows = [(1, "antes", 0, True), (1, "antes", 2, True), (1, "antes", 2, False), (1, "antes", 3, True), (0, "depois", 1, False)]
    got = {(r.treat_quintil, r.tempo): tuple(r)[3:] for r in survival_curve(spark.createDataFrame(rows, "treat_quintil int, inicio string, duracao int, saiu boolean")).collect()}
    assert {k: v[:2] for k, v in got.items()} == {(1, 0): (4, 1), (1, 1): (3, 0), (1, 2): (3, 1), (1, 3): (1, 1), (0, 0): (1, 0), (0, 1): (1, 0)}
    assert {k: v[2] for k, v in got.items()} == pytest.approx({(1, 0): 0.75, (1, 1): 0.75, (1, 2): 0.5, (1, 3): 0.0, (0, 0): 1.0, (0, 1): 1.0})


def test_companies_with_one_municipality(spark):
    rows = [("001", "0001", "7"), ("1", "0001", "7.0"), ("2", "0001", "7"), ("2", "0001", "8"), ("3", "0002", "7"), ("4", "0001", None), ("x", "0001", "7")]
    offices = spark.createDataFrame(rows, "cnpj_basico string, cnpj_ordem string, municipio string")
    assert [tuple(r) for r in company_municipalities(offices).collect()] == [(1, 7)]


def test_first_stage_that_loses_a_municipality(spark):
    def ids(*names):
        return spark.createDataFrame([(n,) for n in names], "id_municipio string")

    passed = dict(zip(STAGES, [ids("b", "c", "d", "x"), ids("b", "c", "d"), ids("c", "d", "d"), ids("c", "d"), ids("d"), ids("b", "d")]))
    table = municipality_attrition(ids("a", "a", "b", "c", "d"), passed)
    assert dict(map(tuple, table.collect())) == {"a": "sem pagamentos", "b": "sem braco", "c": "sem par", "d": "mantido"}
    assert list(remaining_after_stages(table).values()) == [3, 3, 2, 2, 1, 1]
