"""Matching under every arm definition, and effects on matched municipalities, against plain loops."""

import os

import numpy as np
import pytest

from panelkit.plans import matching
from panelkit.plans.covariates import matching_table_job
from panelkit.plans.registry import mei_panel_with_arms_job
from panelkit.session import reliable_checkpoint
from tests.test_matching import _brute_greedy


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pairs_of_all_arms(spark, folder):
    table = reliable_checkpoint(matching_table_job(spark, folder))
    want = set()
    for label, arm in matching.ARMS.items():
        units = matching.matching_units(matching.buffered_sample(table, arm), arm).collect()
        rows = [(u["uid"], u["__arm"], u["cod_regiao"], *[u[x] for x in matching.X]) for u in units]
        want |= {(label, t.split("|")[0], c.split("|")[0]) for t, c, _ in _brute_greedy(rows)}
    got = [(r.braco, r.id_tratado, r.id_controle) for r in matching.greedy_match_all_arms_job(spark, folder).collect()]
    assert len(got) == len(want) > 0 and set(got) == want


def test_effects_on_matched_municipalities(spark, folder):
    pairs = matching.greedy_match_pairs_job(spark, folder).collect()
    matched = {(r.id_tratado, 1) for r in pairs} | {(r.id_controle, 0) for r in pairs}
    series = {}
    for r in mei_panel_with_arms_job(spark, folder).where("setor = 'Total'").collect():
        if (r.id_municipio, r.treat_quintil) in matched:
            series.setdefault((r.mun, r.ano_tratamento), {})[r.ano] = r.log_estoque
    got = {(r.grupo, r.tempo): (r.att, r.n_tratados, r.n_controles) for r in matching.att_gt_matched_mei_job(spark, folder).collect()}
    assert {t for _, t in got} == set(range(2017, 2025)) and {g for g, _ in got} == {2021}
    for (g, t), (att, treated, controls) in got.items():
        base = g - 1 if t >= g else t - 1
        change = {arm: [ys[t] - ys[base] for (_, cohort), ys in series.items() if cohort == arm] for arm in (g, 0)}
        assert (treated, controls) == (len(change[g]), len(change[0]))
        assert att == pytest.approx(np.mean(change[g]) - np.mean(change[0]))
