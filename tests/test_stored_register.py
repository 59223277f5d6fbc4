"""The register in buckets: same flows, no shuffle for the join, and releases that replace one table."""

import os

import pytest

from panelkit.plans import registry, stored_register
from panelkit.plans.outputs import write_outputs
from panelkit.session import ensure_checkpoint_dir
from panelkit.sources import Tables
from panelkit.sources.buckets import read_buckets
from tests.oracle import assert_same, duck, rows_of_spark


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flows_from_buckets_match_reference_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(stored_register.registry_flows_from_buckets_job(spark, folder), duck(folder), registry.REGISTRY_FLOWS_SQL)


def test_stored_register_joins_without_a_shuffle(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    stored_register.store_establishments(t.estabelecimentos, scratch, 4)
    stored_register.store_lifespans(t.simples, scratch, 4)
    # As in a later session, whose catalog doesn't know the tables.
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = registry.mei_establishments(read_buckets(spark, scratch, "establishments"), read_buckets(spark, scratch, "lifespans"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Join" in plan and "Exchange" not in plan
        assert rows_of_spark(joined) == rows_of_spark(registry.mei_establishments(t.estabelecimentos, registry.mei_lifespans(t.simples)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_new_release_replaces_the_lifespans_only(spark, data_root, scratch):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    stored_register.store_establishments(t.estabelecimentos, scratch, 4)
    places = set(os.listdir(f"{scratch}/establishments"))
    for release in (t.simples, t.simples.where("cnpj_basico < '5'")):
        stored_register.store_lifespans(release, scratch, 4)
        want = registry.registry_flows(registry.mei_establishments(t.estabelecimentos, registry.mei_lifespans(release)))
        assert rows_of_spark(stored_register.stored_flows(spark, scratch)) == rows_of_spark(want)
    assert set(os.listdir(f"{scratch}/establishments")) == places
    with pytest.raises(ValueError):
        read_buckets(spark, scratch, "partners")


def test_a_finished_job_leaves_only_its_result(spark, data_root, scratch):
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(folder))
    written = write_outputs(spark, os.path.join(data_root, "sf0.001"), scratch, ["registry_panel", "population_extract"])
    assert set(os.listdir(folder)) == before
    assert {name: spark.read.parquet(f"{scratch}/{name}.parquet").count() for name in written} == written
