import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.effects import att_bootstrap, att_event_series, att_gt, att_summary, event_study, twfe
from panelkit.plans import effects

# Four units: two never treated, one adopting at t = 2 and one at t = 3.
G9 = [(1, 0, [1, 2, 3]), (2, 0, [2, 3, 4]), (3, 2, [3, 6, 8]), (4, 3, [1, 2, 7])]


def _panel(spark, units=G9):
    rows = [(u, g, t + 1, float(y)) for u, g, ys in units for t, y in enumerate(ys)]
    return spark.createDataFrame(rows, "mun long, ano_tratamento int, ano int, log_estoque double")


def test_group_time_effects_example(spark):
    cells = {(r.grupo, r.tempo): r.att for r in att_gt(_panel(spark), **effects.MEI).collect()}
    assert cells == pytest.approx({(2, 2): 2.0, (2, 3): 3.0, (3, 2): 0.0, (3, 3): 4.0})


def test_event_study_example(spark):
    es = {r.evento: r.att for r in event_study(att_gt(_panel(spark), **effects.MEI)).collect()}
    assert es == pytest.approx({-1: 0.0, 0: 3.0, 1: 3.0})
    series = {(r.grupo, r.tempo): (r.evento, r.pos) for r in att_event_series(att_gt(_panel(spark), **effects.MEI)).collect()}
    assert series[(3, 2)] == (-1, 0) and series[(2, 3)] == (1, 1)


def test_twfe_example(spark):
    out = twfe(_panel(spark), "mun", "ano", "log_estoque", effects._treated_now(), "ano_tratamento").collect()[0]
    assert out.coef == pytest.approx(3.1) and out.n_obs == 12 and out.n_unidades == 4


def _dummy_ols(units):
    rows = [(u, t, float(y), 1.0 if g > 0 and t + 1 >= g else 0.0) for u, g, ys in units for t, y in enumerate(ys)]
    ids = sorted({r[0] for r in rows})
    periods = sorted({r[1] for r in rows})
    X = np.array([[r[3]] + [1.0 if r[0] == i else 0.0 for i in ids] + [1.0 if r[1] == p else 0.0 for p in periods[1:]]
                  for r in rows])
    yv = np.array([r[2] for r in rows])
    return np.linalg.lstsq(X, yv, rcond=None)[0][0]


def test_twfe_equals_dummy_regression(spark):
    rng = np.random.default_rng(3)
    units = [(u, int(rng.choice([0, 0, 3, 4, 6])), list(rng.normal(size=7).round(3))) for u in range(40)]
    out = twfe(_panel(spark, units), "mun", "ano", "log_estoque", effects._treated_now(), "ano_tratamento").collect()[0]
    assert out.coef == pytest.approx(_dummy_ols(units), rel=1e-9)


def test_att_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    units = [(u, int(rng.choice([0, 0, 3, 5])), list(rng.normal(size=6).round(3))) for u in range(60)]
    got = {(r.grupo, r.tempo): r for r in att_gt(_panel(spark, units), **effects.MEI, with_variance=True).collect()}
    for g in (3, 5):
        for t in range(2, 7):
            b = g - 1 if t >= g else t - 1
            d1 = [ys[t - 1] - ys[b - 1] for _, gg, ys in units if gg == g]
            d0 = [ys[t - 1] - ys[b - 1] for _, gg, ys in units if gg == 0]
            assert got[(g, t)].att == pytest.approx(np.mean(d1) - np.mean(d0))
            assert got[(g, t)].n_tratados == len(d1) and got[(g, t)].n_controles == len(d0)
            assert got[(g, t)].v1 == pytest.approx(np.var(d1))
    summary = att_summary(att_gt(_panel(spark, units), **effects.MEI, with_variance=True)).collect()
    assert all(r.ci_inferior <= r.att <= r.ci_superior for r in summary)


def test_unbalanced_units_are_left_out(spark):
    units = G9 + [(5, 0, [9, 9])]
    cells = {(r.grupo, r.tempo): r.n_controles for r in att_gt(_panel(spark, units), **effects.MEI).collect()}
    assert set(cells.values()) == {2}


def test_bootstrap_bands_cover_estimates(spark):
    rng = np.random.default_rng(11)
    units = [(u, int(rng.choice([0, 0, 3])), list(rng.normal(size=5).round(3))) for u in range(50)]
    out = att_bootstrap(_panel(spark, units), **effects.MEI, draws=199).collect()
    assert out and all(r.banda_inferior <= r.att <= r.banda_superior and r.se > 0 for r in out)


def test_bootstrap_errors_agree_with_analytic_ones(spark):
    rng = np.random.default_rng(5)
    panel = _panel(spark, [(u, int(rng.choice([0, 3])), list(rng.normal(size=4).round(3))) for u in range(200)])
    out = {(r.grupo, r.tempo): r for r in att_bootstrap(panel, **effects.MEI).collect()}
    plain = {(r.grupo, r.tempo): r.se for r in att_summary(att_gt(panel, **effects.MEI, with_variance=True)).collect()}
    assert out.keys() == plain.keys() and len(out) == 3
    assert all(out[cell].se == pytest.approx(se, rel=0.15) for cell, se in plain.items())
    # The largest of three standardised deviations: between one normal quantile and three independent ones.
    assert all(1.8 < r.c_critico < 2.7 for r in out.values())


@pytest.mark.parametrize("job", ["att_gt_mei_job", "att_gt_jobs_job", "twfe_mei_job", "twfe_jobs_job",
                                 "att_gt_mei_by_sector_job", "twfe_mei_by_sector_job"])
def test_effect_jobs_run(spark, data_root, job):
    df = getattr(effects, job)(spark, os.path.join(data_root, "sf0.001"))
    assert df.count() >= 0


def test_sector_total_equals_total_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    by = effects.att_gt_mei_by_sector_job(spark, folder).where(F.col("setor") == "Total").drop("setor")
    total = effects.att_gt_mei_job(spark, folder)
    assert sorted(map(tuple, by.collect())) == sorted(map(tuple, total.collect()))
