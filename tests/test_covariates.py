import os

import pytest

from panelkit.plans import covariates
from tests.oracle import assert_same, duck

CASES = [
    ("municipal_covariates_job", "MUNICIPAL_COVARIATES_SQL"),
    ("homicide_rates_job", "HOMICIDE_RATES_SQL"),
    ("matching_table_job", "MATCHING_TABLE_SQL"),
    ("imputation_report_job", "IMPUTATION_REPORT_SQL"),
    ("jobs_panel_with_treatment_year_job", "JOBS_PANEL_WITH_TREATMENT_YEAR_SQL"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_covariates_match_reference_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale)
    df = getattr(covariates, job)(spark, folder)
    assert_same(df, duck(folder), getattr(covariates, sql), digits=6)


def test_homicide_export_with_title_line(spark, scratch):
    # A made-up export: title line, header, two data rows, a blank line, trailing delimiters.
    path = os.path.join(scratch, "homicidios.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Taxa de homicidios por municipio;\n")
        fh.write("Sigla;Codigo;Nome;2017;2018;2019;\n")
        fh.write("RO;1100015;Alta;1,0;2;3.5;\n")
        fh.write("SP;3500105.0;Baixa;;;;\n\n")
    df = covariates.homicide_rates(covariates.read_homicide_export(spark, path))
    assert sorted(tuple(r) for r in df.collect()) == [("1100015", 3.5), ("3500105", None)]
