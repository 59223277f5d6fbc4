import os

import pytest
from pyspark.sql import functions as F

from panelkit.plans import matching, registry, study
from panelkit.plans.jobs import jobs_panel_job
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_study_panel_extends_the_register_panel(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    panel = study.study_panel_job(spark, folder).cache()
    mei = registry.mei_panel_with_arms_job(spark, folder)
    assert rows_of_spark(panel.select(mei.columns)) == rows_of_spark(mei)
    rows = panel.collect()
    jobs = {(r.id_municipio, r.setor, r.ano): r.quantidade_vinculos_ativos for r in jobs_panel_job(spark, folder).collect()}
    assert all(r.vinculos == jobs.get((r.id_municipio, r.setor, r.ano)) for r in rows)
    pairs = matching.greedy_match_pairs_job(spark, folder).collect()
    matched = {r.id_tratado for r in pairs} | {r.id_controle for r in pairs}
    assert all(r.keep_match_quintil == (r.id_municipio in matched) for r in rows)
    assert panel.groupBy("mun").count().where(F.col("count") != 45).isEmpty()
