import os

import pytest
from pyspark.sql import functions as F

from panelkit.operators.spatial import nearest_within_levels, pairs_within, spatial_buffer
from panelkit.plans import matching
from tests.oracle import assert_same, duck

CASES = [
    ("close_control_pairs_job", "CLOSE_CONTROL_PAIRS_SQL"),
    ("control_nearest_treated_km_job", "CONTROL_NEAREST_TREATED_KM_SQL"),
    ("buffered_sample_job", "BUFFERED_SAMPLE_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_spatial_match_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    df = getattr(matching, job)(spark, folder)
    assert_same(df, duck(folder), getattr(matching, sql), digits=6)


def test_buffer_radius_on_the_equator(spark):
    units = spark.createDataFrame(
        [("T", 0.0, 0.0, 1), ("A", 0.26, 0.0, 0), ("B", 0.2696, 0.0, 0), ("C", 179.9, 0.0, 0)],
        "id_municipio string, longitude double, latitude double, treat_quintil int")
    pairs = {r.id_controle: r.km for r in matching.close_control_pairs(units).collect()}
    assert list(pairs) == ["A"] and pairs["A"] == pytest.approx(28.944, abs=1e-3)
    kept = sorted(r.id_municipio for r in spatial_buffer(units, "treat_quintil").collect())
    assert kept == ["B", "C", "T"]
    far = units.where(F.col("id_municipio") != "A")
    assert spatial_buffer(far, "treat_quintil").count() == 3


def test_pairs_across_date_line_and_pole(spark):
    left = spark.createDataFrame([("a", 179.99, 10.0), ("p", 0.0, 89.99)], "id string, longitude double, latitude double")
    right = spark.createDataFrame([("b", -179.99, 10.0), ("q", 180.0, 89.99)], "id string, longitude double, latitude double")
    got = {(r.l_id, r.r_id) for r in pairs_within(left, right, 30.0).collect()}
    assert got == {("a", "b"), ("p", "q")}


def test_pairs_of_crowds_and_missing_places(spark):
    places = [(0.0, 0.0), (-0.0, 0.0), (0.1, 0.1), (0.1, 0.1), (5.0, 5.0), (None, 0.0), (None, 0.0)]
    left = spark.createDataFrame([(i, *place) for i, place in enumerate(places)] + [(0, 0.0, 0.0)], "id int, longitude double, latitude double")
    right = left.where("id < 6")
    near = {0: {0, 1, 2, 3}, 1: {0, 1, 2, 3}, 2: {0, 1, 2, 3}, 3: {0, 1, 2, 3}, 4: {4}}
    want = sorted((a, b) for a, found in near.items() for b in found for _ in range((1 + (a == 0)) * (1 + (b == 0))))
    assert sorted((r.l_id, r.r_id) for r in pairs_within(left, right, 30.0).collect()) == want
    assert sorted(r.id for r in pairs_within(left, right, 30.0, how="left_semi").collect()) == [0, 0, 1, 2, 3, 4]


def test_nearest_matches_brute_force(spark):
    import random

    rnd = random.Random(4)
    q = [(f"q{i}", rnd.uniform(-75, -30), rnd.uniform(-35, 5)) for i in range(60)]
    c = [(f"c{i}", rnd.uniform(-75, -30), rnd.uniform(-35, 5)) for i in range(7)] + [("c9", 0.0, 0.0)]
    qs = spark.createDataFrame(q, "id string, longitude double, latitude double")
    cs = spark.createDataFrame(c, "id string, longitude double, latitude double")
    got = {r.id: (r.nearest_id, r.km) for r in nearest_within_levels(qs, cs, "id", "id").collect()}
    import math

    def km(a, b):
        k = math.pi / 180
        v = math.sin(a[2] * k) * math.sin(b[2] * k) + math.cos(a[2] * k) * math.cos(b[2] * k) * math.cos((a[1] - b[1]) * k)
        return 6378.388 * math.acos(max(-1.0, min(1.0, v)))

    for p in q:
        best = min((km(p, x), x[0]) for x in c)
        assert got[p[0]][0] == best[1] and got[p[0]][1] == pytest.approx(best[0])


def test_nearest_from_a_crowded_and_a_missing_place(spark):
    queries = spark.createDataFrame([(f"q{i}", 0.0, 0.0) for i in range(30)] + [("x", None, None)], "id string, longitude double, latitude double")
    places = spark.createDataFrame([("b", 10.0, 0.0), ("a", 10.0, 0.0), ("c", 50.0, 0.0)], "id string, longitude double, latitude double")
    got = {r.id: r.nearest_id for r in nearest_within_levels(queries, places, "id", "id").collect()}
    assert got == {**{f"q{i}": "a" for i in range(30)}, "x": None}


def _units(spark, rows):
    return spark.createDataFrame(
        [(f"{i}|{x}", i, a, r, float(x)) for i, a, r, x in rows],
        "uid string, id_municipio string, __arm int, cod_regiao string, __x0 double")


def test_greedy_example_differs_from_optimal(spark):
    # Region 1: treated T1 = 1.0, T2 = 0.0; controls C1 = 0.4, C2 = 2.0.  Region 2: T3 = 0.4.
    units = _units(spark, [("T1", 1, "1", 1.0), ("T2", 1, "1", 0.0), ("C1", 0, "1", 0.4), ("C2", 0, "1", 2.0),
                           ("T3", 1, "2", 0.4)])
    got = {(r.id_tratado, r.id_controle): r.par for r in matching.greedy_match(units, cols=["__x0"], k=1).collect()}
    assert got == {("T1", "C1"): 1, ("T2", "C2"): 2}


def _distances(rows):
    """Mahalanobis distance between two units by name, under the pooled covariance."""
    import numpy as np

    x = {r[0]: np.array(r[3:], dtype=float) for r in rows}
    arms = [np.array([x[r[0]] for r in rows if r[1] == arm]) for arm in (0, 1)]
    s = sum((len(a) - 1) * np.atleast_2d(np.cov(a.T)) for a in arms) / (len(rows) - 2)
    p = np.linalg.pinv(s)
    return lambda a, b: float(np.sqrt((x[a] - x[b]) @ p @ (x[a] - x[b])))


def _brute_greedy(rows, caliper=None, distance=None):
    import numpy as np

    x = {r[0]: np.array(r[3:], dtype=float) for r in rows}
    between, sd = _distances(rows), np.std(np.array(list(x.values())), axis=0, ddof=1)
    taken, out = set(), []
    for t in sorted(r for r in rows if r[1] == 1):
        near = [(round(between(t[0], c[0]), 9), c[0]) for c in rows if c[1] == 0 and c[2] == t[2] and c[0] not in taken]
        if caliper is not None:
            near = [(d, c) for d, c in near if np.all(np.abs(x[t[0]] - x[c]) <= caliper * sd)]
        near = [(d, c) for d, c in near if distance is None or d <= distance]
        if near:
            best = min(near)
            taken.add(best[1])
            out.append((t[0], best[1], best[0]))
    return out


@pytest.mark.parametrize("caliper", [None, 0.25])
def test_greedy_equals_sequential_loop(spark, caliper):
    import numpy as np

    rng = np.random.default_rng(8)
    rows = []
    for i in range(60):
        arm = int(i % 2)
        base = rng.normal(size=3) + (0.6 if arm else 0.0)
        if i % 17 == 0:
            base = np.zeros(3)  # a crowd of identical units, as after zero imputation
        rows.append((f"u{i:03d}", arm, str(1 + i % 3), *base.round(3)))
    df = spark.createDataFrame(
        [(f"{r[0]}", r[0], r[1], r[2], *map(float, r[3:])) for r in rows],
        "uid string, id_municipio string, __arm int, cod_regiao string, __x0 double, __x1 double, __x2 double")
    got = matching.greedy_match(df, cols=["__x0", "__x1", "__x2"], caliper_sd=caliper, k=3).collect()
    want = _brute_greedy(rows, caliper)
    assert sorted((r.id_tratado, r.id_controle) for r in got) == sorted((t, c) for t, c, _ in want)
    dist = {(t, c): d for t, c, d in want}
    assert all(r.distancia == pytest.approx(dist[(r.id_tratado, r.id_controle)]) for r in got)
    order = [r.id_tratado for r in sorted(got, key=lambda r: r.par)]
    assert order == sorted(order) and sorted(r.par for r in got) == list(range(1, len(got) + 1))


def _crowd_rows():
    """Crowds of equal units in a region short of controls and in one with enough of them."""
    import numpy as np

    rng = np.random.default_rng(3)
    rows = [(f"t{i:03d}", 1, "1", 0.0, 0.0) for i in range(40)] + [(f"c{i:03d}", 0, "1", 0.0, 0.0) for i in range(15)]
    rows += [(f"c{i:03d}", 0, "1", *rng.normal(size=2).round(2)) for i in range(15, 60)]
    rows += [(f"t{i:03d}", 1, "2", *rng.normal(size=2).round(1)) for i in range(40, 80)]
    return rows + [(f"c{i:03d}", 0, "2", *rng.normal(size=2).round(1)) for i in range(60, 85)]


def _frame(spark, rows):
    columns = "".join(f", __x{i} double" for i in range(len(rows[0]) - 3))
    return spark.createDataFrame([(r[0], r[0], r[1], r[2], *map(float, r[3:])) for r in rows],
                                 f"uid string, id_municipio string, __arm int, cod_regiao string{columns}")


def test_crowds_take_few_rounds_and_match_like_the_loop(spark, monkeypatch):
    from panelkit.session import LoopTable

    written, write = [], LoopTable.write
    monkeypatch.setattr(LoopTable, "write", lambda self, df: written.append(1) or write(self, df))
    rows = _crowd_rows()
    got = matching.greedy_match(_frame(spark, rows), cols=["__x0", "__x1"]).collect()
    assert sorted((r.id_tratado, r.id_controle) for r in got) == sorted((t, c) for t, c, _ in _brute_greedy(rows))
    assert len(written) < 25


@pytest.mark.parametrize("limit", [0.3, 1.0])
def test_distance_caliper_equals_sequential_loop(spark, limit):
    rows = _crowd_rows()
    got = matching.greedy_match(_frame(spark, rows), cols=["__x0", "__x1"], max_distance=limit, k=5).collect()
    want = _brute_greedy(rows, distance=limit)
    assert sorted((r.id_tratado, r.id_controle) for r in got) == sorted((t, c) for t, c, _ in want)


def test_nearest_pairs_keep_ties(spark):
    import numpy as np

    rows = _crowd_rows()
    distance = _distances(rows)
    want = set()
    for t in (r for r in rows if r[1] == 1):
        near = {c[0]: distance(t[0], c[0]) for c in rows if c[1] == 0 and c[2] == t[2]}
        for c, d in near.items():
            place = 1 + int(np.sum(np.array(list(near.values())) < d - 1e-9))
            if place <= 4:
                want.add((t[0], c, place))
    got = matching.nearest_pairs(_frame(spark, rows), nearest=4, cols=["__x0", "__x1"]).collect()
    assert {(r.id_tratado, r.id_controle, r.ordem) for r in got} == want and len(got) == len(want)
    assert all(r.distancia == pytest.approx(distance(r.id_tratado, r.id_controle), abs=1e-9) for r in got)


def test_balance_has_all_rows_and_matched_arms_of_equal_size(spark, data_root):
    for scale in ("sf0.001", "odd"):
        units = matching.matching_units(matching.buffered_sample_job(spark, os.path.join(data_root, scale)))
        rows = matching.match_balance(units).collect()
        assert len({(r.amostra, r.covariavel) for r in rows}) == len(rows) == 25
        assert all(r.n_tratados == r.n_controles for r in rows if r.amostra != "antes")
        before = {r.covariavel: r for r in rows if r.amostra == "antes"}
        want = units.where("__arm = 1").agg(F.count("*"), F.avg("__x2"), F.stddev_samp("__x2")).first()
        row = before["log_populacao"]
        assert (row.n_tratados, row.media_tratados) == (want[0], pytest.approx(want[1]))
        assert row.dif_padronizada == pytest.approx((row.media_tratados - row.media_controles) / want[2])
        free = matching.greedy_match(units).count()
        assert {r.n_tratados for r in rows if r.amostra == "sem caliper"} == {free}
    assert len(matching.match_balance(units.where(F.lit(False))).collect()) == 25


def test_each_row_of_the_matched_sample_has_its_own_pair(spark):
    # Municipality A has two units, which differ in phone density, and one of its rows is repeated.
    rows = [("A", 1, 10.0), ("A", 1, 10.0), ("A", 1, 20.0), ("B", 0, 11.0), ("C", 0, 21.0), ("D", 0, 90.0)]
    sample = spark.createDataFrame([(i, arm, "1", 0.5, tel, 100, 1.0, 2.0) for i, arm, tel in rows],
                                   "id_municipio string, treat_quintil int, cod_regiao string, idhm_e double, densidade_tel double, populacao long, pib_per_capita double, taxa_homicidio double")
    pairs = matching.greedy_match(matching.matching_units(sample), with_units=True)
    got = matching.matched_sample(sample, pairs)
    assert got.columns == [*sample.columns, "subclass", "weights"]
    assert sorted((r.id_municipio, r.densidade_tel, r.subclass) for r in got.collect()) == [("A", 10.0, 1), ("A", 10.0, 1), ("A", 20.0, 2), ("B", 11.0, 1), ("C", 21.0, 2)]


def test_matched_sample_of_a_folder(spark, data_root):
    folder = os.path.join(data_root, "odd")
    got = matching.matched_sample_job(spark, folder).select("id_municipio", "treat_quintil", "subclass").distinct().collect()
    pairs = {r.par: (r.id_tratado, r.id_controle) for r in matching.greedy_match_pairs_job(spark, folder).collect()}
    assert pairs and {(r.subclass, r.treat_quintil): r.id_municipio for r in got} == {(par, arm): ids[1 - arm] for par, ids in pairs.items() for arm in (0, 1)}
