"""Effects adjusted for covariates, joint bands and fixed effects on panels with gaps, against plain NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.adjusted import att_gt_adjusted
from panelkit.operators.effects import att_gt, att_summary, event_study, event_study_bands, joint_critical_value
from panelkit.operators.regression import fixed_effects
from panelkit.plans.effects import MEI


def made_units(seed, n=160, covariates=2, periods=4):
    """Units with (cohort, covariates, outcomes); adoption and trend depend on the covariates."""
    made = np.random.default_rng(seed)
    x = made.normal(size=(n, covariates)) * [1, 50][:covariates] + 3
    lean = 1 / (1 + np.exp(-(x[:, 0] - 3)))
    cohort = np.where(made.random(n) < 0.2 + 0.5 * lean, made.choice([3, 4], n), 0)
    time = np.arange(1, periods + 1)
    y = x[:, :1] * time + made.normal(size=(n, periods)) + 2 * ((cohort[:, None] > 0) & (time >= cohort[:, None]))
    return cohort, x, y


def panel_of(spark, cohort, y):
    rows = [(u, int(g), t + 1, float(v)) for u, (g, ys) in enumerate(zip(cohort, y)) for t, v in enumerate(ys) if v is not None]
    return spark.createDataFrame(rows, "mun long, ano_tratamento int, ano int, log_estoque double")


def covariates_of(spark, x):
    return spark.createDataFrame([(u, *map(float, row)) for u, row in enumerate(x)], "mun long, a double, b double")


def plain_doubly_robust(d, x, dy):
    """The estimate and its influence-based error, written out for one cell."""
    X = np.column_stack([np.ones(len(x)), x])
    g = np.linalg.lstsq(X[~d], dy[~d], rcond=None)[0]
    b = np.zeros(X.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-X @ b))
        b = b + np.linalg.solve((X * (p * (1 - p))[:, None]).T @ X, X.T @ (d - p))
    p = 1 / (1 + np.exp(-X @ b))
    w, r, n = np.where(d, 0, p / (1 - p)), dy - X @ g, len(d)
    m1, m0 = r[d].mean(), (w * r).sum() / w.sum()
    ols = (~d * r)[:, None] * X @ np.linalg.inv(X[~d].T @ X[~d] / n)
    ps = (d - p)[:, None] * X @ np.linalg.inv((X * (p * (1 - p))[:, None]).T @ X / n)
    treat = (d * (r - m1) - ols @ (d[:, None] * X).mean(0)) / d.mean()
    control = (w * (r - m0) + ps @ ((w * (r - m0))[:, None] * X).mean(0) - ols @ (w[:, None] * X).mean(0)) / w.mean()
    return m1 - m0, np.sqrt(((treat - control) ** 2).sum()) / n


def test_doubly_robust_effects_equal_a_plain_version(spark):
    cohort, x, y = made_units(1)
    got = {(r.grupo, r.tempo): r for r in att_gt_adjusted(panel_of(spark, cohort, y), covariates_of(spark, x), ["a", "b"], **MEI).collect()}
    assert len(got) == 6
    for (g, t), r in got.items():
        used = (cohort == g) | (cohort == 0)
        base = g - 1 if t >= g else t - 1
        att, se = plain_doubly_robust((cohort == g)[used], x[used], (y[:, t - 1] - y[:, base - 1])[used])
        assert (r.att, r.se) == pytest.approx((att, se), rel=1e-6)
        assert (r.n_tratados, r.n_controles) == ((cohort == g).sum(), (cohort == 0).sum())


def test_doubly_robust_laws(spark):
    cohort, x, y = made_units(2)
    panel, known = panel_of(spark, cohort, y), covariates_of(spark, x)
    plain = {(r.grupo, r.tempo): (r.att, r.se) for r in att_summary(att_gt(panel, **MEI, with_variance=True)).collect()}
    alone = {(r.grupo, r.tempo): (r.att, r.se) for r in att_gt_adjusted(panel, known, [], **MEI).collect()}
    assert alone.keys() == plain.keys() and all(alone[c] == pytest.approx(plain[c]) for c in plain)
    # Linear in the covariates, plus 5 from adoption on.
    exact = x[:, :1] * np.arange(1, 5) + 5 * ((cohort[:, None] > 0) & (np.arange(1, 5) >= cohort[:, None]))
    found = att_gt_adjusted(panel_of(spark, cohort, exact), known.withColumn("b", F.col("b") * 1000), ["a", "b"], **MEI).collect()
    assert all(r.att == pytest.approx(5.0 if r.tempo >= r.grupo else 0.0, abs=1e-8) for r in found) and len(found) == 6


def test_cells_without_a_unique_fit_are_left_out(spark):
    cohort, x, y = made_units(3)
    twice = covariates_of(spark, x).withColumn("b", 2 * F.col("a"))
    assert att_gt_adjusted(panel_of(spark, cohort, y), twice, ["a", "b"], **MEI).isEmpty()
    # Cohort 4 lies beyond all never-treated units, so its propensity has no maximum.
    apart = np.where((cohort == 4)[:, None], 100 + x, x)
    assert {r.grupo for r in att_gt_adjusted(panel_of(spark, cohort, y), covariates_of(spark, apart), ["a", "b"], **MEI).collect()} == {3}
    assert att_gt_adjusted(panel_of(spark, cohort, y), covariates_of(spark, x).limit(0), ["a", "b"], **MEI).isEmpty()


def test_event_study_bands(spark):
    cohort, _, y = made_units(4, n=120)
    panel = panel_of(spark, cohort, y)
    got = {r.evento: r for r in event_study_bands(panel, **MEI).collect()}
    cells = att_gt(panel, **MEI, with_variance=True)
    assert {e: r.att for e, r in got.items()} == pytest.approx({r.evento: r.att for r in event_study(cells).collect()})
    alone = {r.tempo - r.grupo: r.se for r in att_summary(cells).collect() if r.tempo - r.grupo in (-2, 1)}
    assert all(got[event].se == pytest.approx(se) for event, se in alone.items())
    # Standard errors of a bootstrap over units.
    made, draws = np.random.default_rng(5), {event: [] for event in got}
    for _ in range(1500):
        drawn = made.integers(0, len(y), len(y))
        c, z = cohort[drawn], y[drawn]
        sums = {event: [0.0, 0] for event in got}
        for g in (3, 4):
            for t in range(2, 5):
                change = z[:, t - 1] - z[:, (g - 1 if t >= g else t - 1) - 1]
                sums[t - g][0] += (c == g).sum() * (change[c == g].mean() - change[c == 0].mean())
                sums[t - g][1] += (c == g).sum()
        for event, (total, n) in sums.items():
            draws[event].append(total / n)
    assert all(got[event].se == pytest.approx(np.std(values), rel=0.12) for event, values in draws.items())
    assert len({r.critico for r in got.values()}) == 1
    assert all(r.banda_superior - r.att == pytest.approx(r.critico * r.se) for r in got.values())


def test_critical_values():
    assert joint_critical_value(np.eye(1)) == pytest.approx(1.96, abs=0.01)
    assert joint_critical_value(np.ones((3, 3))) == pytest.approx(1.96, abs=0.01)
    assert joint_critical_value(np.eye(4)) == pytest.approx(2.491, abs=0.01)


def test_bands_without_spread(spark):
    flat = event_study_bands(panel_of(spark, [0, 0, 3, 3], np.ones((4, 4))), **MEI).collect()
    assert flat and all((r.se, r.critico, r.banda_inferior) == (0.0, None, r.att) for r in flat)


def dummy_regression(rows, terms):
    """Coefficients and clustered errors with all indicator columns written out; rows are (unit, period, y, x...)."""
    units, periods = (sorted({row[k] for row in rows}) for k in (0, 1))
    X = np.array([[*row[3 : 3 + terms], *(row[0] == u for u in units), *(row[1] == p for p in periods[1:])] for row in rows], float)
    y = np.array([row[2] for row in rows])
    inverse = np.linalg.pinv(X.T @ X)
    b = inverse @ X.T @ y
    scores = np.array([X[mine].T @ (y - X @ b)[mine] for u in units for mine in [np.array([row[0] == u for row in rows])]])
    v = inverse @ scores.T @ scores @ inverse * len(units) / (len(units) - 1)
    return b[:terms], np.sqrt(np.diag(v)[:terms])


def test_fixed_effects_on_a_panel_with_gaps(spark):
    made = np.random.default_rng(6)
    rows = [(u, t, float(made.normal() + u + t), float(made.normal() + t * (u % 3)), float(u > 20 and t > 3), float(u)) for u in range(40) for t in range(1, 8) if made.random() < 0.7]
    frame = spark.createDataFrame([(*row, "a") for row in rows] + [(1, 1, None, 1.0, 1.0, 1.0, "a"), (99, 2, 5.0, 1.0, 0.0, 1.0, "b")],
                                  "u long, t int, y double, x double, d double, fixed double, part string")
    got = {(r.grupo, r.termo): r for r in fixed_effects(frame, "u", "t", "y", ["x", "d", "fixed"], by="part", groups=["a", "b", "c"]).collect()}
    b, se = dummy_regression(rows, 2)
    for place, term in enumerate(["x", "d"]):
        r = got["a", term]
        assert (r.coef, r.se) == pytest.approx((b[place], se[place]), rel=1e-7)
        assert (r.n_obs, r.n_unidades) == (len(rows), len({row[0] for row in rows}))
    assert got["a", "fixed"].coef is None and got["a", "fixed"].se is None
    assert (got["b", "x"].coef, got["b", "x"].n_obs, got["c", "x"].coef, got["c", "x"].n_obs) == (None, 1, None, 0)
