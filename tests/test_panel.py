"""Balancing a table over a grid of cells."""

import pytest

from panelkit.operators.panel import balance


def test_balance_compares_null_keys_and_fills(spark):
    cells = spark.createDataFrame([("a", 1), ("a", 2), (None, 1), ("b", 1)], "unit string, year int")
    data = spark.createDataFrame([(1, "a", 5, None), (1, None, 7, "x"), (9, "a", 1, "y"), (1, "b", None, "z")], "year int, unit string, n long, note string")
    got = balance(cells, data, ["unit", "year"], {"n": 0})
    assert got.columns == ["unit", "year", "n", "note"] and got.schema["n"].dataType.simpleString() == "bigint"
    assert set(map(tuple, got.collect())) == {("a", 1, 5, None), ("a", 2, 0, None), (None, 1, 7, "x"), ("b", 1, None, "z")}
    filled = balance(cells, data, ["unit", "year"], {"n": 0}, fill_nulls=True)
    assert set(map(tuple, filled.select("unit", "year", "n").collect())) == {("a", 1, 5), ("a", 2, 0), (None, 1, 7), ("b", 1, 0)}


def test_balance_stops_at_a_repeated_cell(spark):
    cells = spark.createDataFrame([("a", 1)], "unit string, year int")
    data = spark.createDataFrame([("a", 1, 5), ("a", 1, 6)], "unit string, year int, n long")
    with pytest.raises(Exception, match='repeated cell: .*"unit":"a"'):
        balance(cells, data, ["unit", "year"], {"n": 0}).collect()
