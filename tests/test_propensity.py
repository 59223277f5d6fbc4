"""Propensity scores: when the fit exists, and the laws that its scores obey."""

import numpy as np
import pytest

from panelkit.plans.matching import X, propensity_scores


def units(spark, covariates, arms):
    rows = [(f"u{k}", str(k), int(arm), *map(float, x)) for k, (x, arm) in enumerate(zip(covariates, arms))]
    return spark.createDataFrame(rows, f"uid string, id_municipio string, __arm int, {', '.join(f'{c} double' for c in X)}")


def sample(n=200):
    random = np.random.default_rng(2)
    x = random.normal(size=(n, len(X)))
    return x, random.random(n) < 1 / (1 + np.exp(-x[:, 0]))


def test_scores_sum_to_the_treated_units_even_with_a_far_one(spark):
    x, arms = sample()
    x[0], arms[0] = [80, 0, 0, 0, 0], True
    rows = propensity_scores(units(spark, x, arms)).collect()
    assert len(rows) == 200 and max(abs(r.logit) for r in rows) > 30
    score = np.array([r.score for r in sorted(rows, key=lambda r: int(r.id_municipio))])
    assert score.sum() == pytest.approx(arms.sum(), abs=1e-6)
    assert x.T @ score == pytest.approx(x.T @ arms, abs=1e-5)


def test_no_rows_without_a_maximum(spark):
    x, arms = sample()
    assert propensity_scores(units(spark, x, x[:, 1] > 0)).count() == 0
    part = arms.copy()
    x[:40, 2], x[40:, 2], part[:40] = 1, 0, True  # one covariate value has treated units only
    assert propensity_scores(units(spark, x, part)).count() == 0
    assert propensity_scores(units(spark, [], [])).count() == 0


def test_constant_covariates_do_not_matter(spark):
    x, arms = sample()
    x[:, 3] = 0
    assert propensity_scores(units(spark, x, arms)).count() == 200
