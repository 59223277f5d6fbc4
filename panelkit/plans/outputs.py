"""Builds the pipelines' results as tables: ``python -m panelkit.plans.outputs INPUT OUTPUT [NAME ...]``."""

from __future__ import annotations

import os
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelkit.plans import covariates, effects, jobs, matching, payments, registry, study
from panelkit.session import build_session, intermediates_removed
from panelkit.sources import write_table

# Each table with its job, and whether an empty result leaves the previous table in place.
OUTPUTS = {
    "jobs_extract": (jobs.jobs_extract_job, False),
    "jobs_by_sector": (jobs.jobs_by_sector_job, True),
    "population_extract": (jobs.population_extract_job, True),
    "jobs_panel": (jobs.jobs_panel_job, False),
    "jobs_panel_no_total": (jobs.jobs_panel_no_total_job, False),
    "payment_rows": (payments.payment_rows_job, False),
    "payment_rows_from_json": (payments.payment_rows_from_json_job, True),
    "annual_payments": (payments.annual_payments_job, False),
    "adoption_arms": (payments.adoption_arms_job, False),
    "registry_bad_rows": (registry.registry_bad_rows_job, False),
    "registry_flows": (registry.registry_flows_job, False),
    "registry_flows_from_text": (registry.registry_flows_from_text_job, False),
    "registry_panel": (registry.registry_panel_job, False),
    "municipal_covariates": (covariates.municipal_covariates_job, True),
    "matching_table": (covariates.matching_table_job, False),
    "matched_flags_greedy": (matching.matched_flags_greedy_job, False),
    "study_panel": (study.study_panel_job, False),
    "mei_regression_table": (effects.mei_regression_table_job, False),
}


def write_outputs(spark: SparkSession, folder: str, target: str, names: Sequence[str] = tuple(OUTPUTS)) -> dict[str, int]:
    """Write the named results over the tables in ``folder`` as ``target/NAME.parquet`` and
    return how many rows each got (0 where an empty result left the previous table).  Tables that a
    job writes on the way are deleted once its result stands."""
    written = {}
    for name in names:
        job, keep_old = OUTPUTS[name]
        with intermediates_removed(spark):
            written[name] = write_table(job(spark, folder), os.path.join(target, f"{name}.parquet"), skip_empty=keep_old)
    return written


if __name__ == "__main__":
    for table, rows in write_outputs(build_session(), sys.argv[1], sys.argv[2], sys.argv[3:] or tuple(OUTPUTS)).items():
        print(f"{table}: {rows} rows")
