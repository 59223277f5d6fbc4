"""The business register kept in buckets of the company key.

Establishments are by far the larger table and the tax regime is delivered anew every month.  Stored in
buckets, the two are shuffled once, when they arrive: a new tax-regime release is written into the same buckets
and joins the establishments where they lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.plans.registry import establishment_fields, mei_establishments, mei_lifespans, registry_flows
from panelkit.session import fresh_path
from panelkit.sources import Tables
from panelkit.sources.buckets import read_buckets, write_buckets


def store_establishments(establishments: DataFrame, store: str, buckets: int) -> None:
    """Keep the establishments' company key, activity and municipality.  Rows without a readable company
    key belong to no company and are left out."""
    fields = establishment_fields(establishments).withColumn("cnpj_basico", F.col("cnpj_basico").try_cast("long"))
    write_buckets(fields.where("cnpj_basico is not null"), store, "establishments", "cnpj_basico", buckets)


def store_lifespans(simples: DataFrame, store: str, buckets: int) -> None:
    """Keep the lifespans of a tax-regime release, in place of the release before."""
    write_buckets(mei_lifespans(simples).where("cnpj_basico is not null"), store, "lifespans", "cnpj_basico", buckets)


def stored_flows(spark: SparkSession, store: str) -> DataFrame:
    """Yearly entries, exits and stock by municipality and sector from the stored register."""
    return registry_flows(mei_establishments(read_buckets(spark, store, "establishments"), read_buckets(spark, store, "lifespans")))


def registry_flows_from_buckets_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store the register in as many buckets as the session shuffles into, and take the flows from there."""
    t, store = Tables(spark, folder), fresh_path(spark, "register")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store_establishments(t.estabelecimentos, store, buckets)
    store_lifespans(t.simples, store, buckets)
    return stored_flows(spark, store)
