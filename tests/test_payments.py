import os

import pytest
from pyspark.sql import functions as F

from panelkit.plans import payments
from tests.oracle import assert_same, duck

CASES = [
    ("payment_rows_job", "PAYMENT_ROWS_SQL"),
    ("payment_month_gaps_job", "PAYMENT_MONTH_GAPS_SQL"),
    ("early_payment_intensity_job", "EARLY_PAYMENT_INTENSITY_SQL"),
    ("population_2020_snapshot_job", "POPULATION_2020_SNAPSHOT_SQL"),
    ("adoption_arms_job", "ADOPTION_ARMS_SQL"),
    ("adoption_summary_job", "ADOPTION_SUMMARY_SQL"),
    ("annual_payments_job", "ANNUAL_PAYMENTS_SQL"),
    ("unmatched_payment_units_job", "UNMATCHED_PAYMENT_UNITS_SQL"),
    ("payments_landing_audit_job", "PAYMENTS_LANDING_AUDIT_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_payments_match_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    df = getattr(payments, job)(spark, folder)
    assert_same(df, duck(folder), getattr(payments, sql), digits=9)


def test_quantile_bins_follow_rank_cutting(spark):
    """Seven ranked units: bins equal quantile cutting of ranks, which is not ntile."""
    from panelkit.operators.ranking import quantile_bin

    df = spark.range(1, 8).withColumnRenamed("id", "r")
    expected = {3: [1, 1, 2, 2, 3, 3, 3], 4: [1, 1, 2, 2, 3, 4, 4], 5: [1, 1, 2, 3, 4, 5, 5]}
    for k, bins in expected.items():
        got = [r[0] for r in df.orderBy("r").select(quantile_bin(F.col("r"), F.lit(7), k)).collect()]
        assert got == bins


def test_global_rank_is_exact_with_many_ranges(spark):
    from panelkit.operators.ranking import global_rank

    n = 5000
    df = spark.range(n).select((F.col("id") % 37).cast("double").alias("v"), F.col("id"))
    ranked, count = global_rank(df, ["v", "id"], rows_per_range=300)
    assert count == n
    got = [tuple(r) for r in ranked.orderBy("rank").select("v", "id", "rank").collect()]
    want = sorted((float(i % 37), i) for i in range(n))
    assert [(v, i) for v, i, _ in got] == want
    assert [r for _, _, r in got] == list(range(1, n + 1))


def test_capped_intensity_cases(spark):
    from panelkit.functions import capped_ratio

    df = spark.createDataFrame([(30.0, 100), (30.0, 20), (30.0, 0), (30.0, None), (0.0, 0)], "x double, p long")
    got = [r[0] for r in df.select(capped_ratio("x", "p")).collect()]
    assert got == [0.3, 1.0, 1.0, None, None]


def test_first_six_rows_mean(spark):
    # Monthly values 10, 20, null, 30, 40, 50, 999 for one unit: the early mean is 30.
    vals = [10, 20, None, 30, 40, 50, 999]
    rows = spark.createDataFrame(
        [(202011 + i if i < 2 else 202101 + i - 2, 1100015, "A", "RO", v) for i, v in enumerate(vals)],
        "AnoMes int, Municipio_Ibge long, Municipio string, Estado string, QT_PagadorPF long",
    )
    out = payments.early_payment_intensity(rows).collect()
    assert len(out) == 1 and out[0]["intensidade_pix_bruta"] == 30.0 and out[0]["id_municipio"] == "1100015"


def test_approximate_cut_points_lie_near_exact_ranks(spark):
    values = [((k * 7919) % 20011) / 20011 for k in range(20011)]
    found = payments.adoption_cutpoints_approx(spark.createDataFrame([(v,) for v in values] + [(None,)], "intensidade_relativa double"))
    assert {(r.k, r.j) for r in found.collect()} == {(k, j) for k in (3, 4, 5) for j in range(1, k)}
    assert all(abs(r.corte - r.j / r.k) < 0.01 for r in found.collect())
    assert payments.adoption_cutpoints_approx(spark.createDataFrame([(None,)], "intensidade_relativa double")).isEmpty()
