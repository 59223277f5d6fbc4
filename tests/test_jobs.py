import os

import pytest

from panelkit.plans import jobs
from tests.oracle import assert_same, duck

CASES = [
    ("jobs_by_sector_job", "JOBS_BY_SECTOR_SQL"),
    ("jobs_extract_job", "JOBS_EXTRACT_SQL"),
    ("population_extract_job", "POPULATION_EXTRACT_SQL"),
    ("jobs_panel_job", "JOBS_PANEL_SQL"),
    ("jobs_panel_no_total_job", "JOBS_PANEL_NO_TOTAL_SQL"),
    ("jobs_panel_from_micro_job", "JOBS_PANEL_FROM_MICRO_SQL"),
    ("jobs_panel_from_micro_filtered_job", "JOBS_PANEL_FROM_MICRO_FILTERED_SQL"),
    ("jobs_balance_audit_job", "JOBS_BALANCE_AUDIT_SQL"),
    ("sector_presets_job", "SECTOR_PRESETS_SQL"),
    ("education_jobs_job", "EDUCATION_JOBS_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_jobs_match_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    df = getattr(jobs, job)(spark, folder)
    assert_same(df, duck(folder), getattr(jobs, sql), digits=5)


def test_jobs_panel_laws(spark, data_root):
    from pyspark.sql import functions as F

    panel = jobs.jobs_panel_job(spark, os.path.join(data_root, "odd"))
    n_ids = panel.select("id_municipio").distinct().count()
    n_years = panel.select("ano").distinct().count()
    assert panel.count() == n_ids * 5 * n_years
    total = panel.where(F.col("setor") == "Total").select("id_municipio", "ano", F.col("quantidade_vinculos_ativos").alias("t"))
    parts = panel.where(F.col("setor") != "Total").groupBy("id_municipio", "ano").agg(F.sum("quantidade_vinculos_ativos").alias("s"))
    bad = total.join(parts, ["id_municipio", "ano"]).where(F.abs(F.col("t") - F.col("s")) > 1e-6)
    assert bad.count() == 0
