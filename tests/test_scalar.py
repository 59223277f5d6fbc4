"""Scalar helpers on text that looks like a number and is none, or is far too large."""

import pytest

from panelkit.functions import scalar


@pytest.mark.parametrize("function, text, want", [
    (scalar.to_number, "12D", None), (scalar.to_number, "Infinity", None), (scalar.to_number, " 12.5 ", 12.5),
    (scalar.to_number, "1e400", None), (scalar.to_number, "-.5e1", -5.0), (scalar.to_number, "", None),
    (scalar.normalize_id, "12D", "0000000"), (scalar.normalize_id, "1100015.0", "1100015"),
    (scalar.division_from_number, "47814", 47), (scalar.division_from_number, "99999999999999", None),
    (scalar.division_from_number, "47814\n", None), (scalar.division_from_number, None, 0),
    (scalar.year_of, "Infinity", 0), (scalar.year_of, "9" * 30, 0), (scalar.year_of, "20190231", 2019),
    (scalar.is_calendar_yyyymmdd, "20190228\n", False), (scalar.is_calendar_yyyymmdd, "20190228", True),
])
def test_scalar(spark, function, text, want):
    frame = spark.createDataFrame([(text,)], "x string")
    assert frame.select(function("x")).first()[0] == want
