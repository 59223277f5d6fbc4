"""Tables stored in buckets of a key: joins between them on that key need no shuffle.

A store is one folder.  Each write puts a table into a new folder of its own there, which comes into force by a
commit, so readers see the old table or the new one and a stopped write leaves nothing that counts.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.sinks import read_commit, write_commit


def write_buckets(df: DataFrame, store: str, name: str, key: str, buckets: int) -> None:
    """Store ``df`` as table ``name``, one file for each of ``buckets`` values of the key's hash.

    Tables that are to be joined need the same type of key and the same number of buckets; a bucket
    is read by one task, so choose the number by the size of the larger table."""
    spark = df.sparkSession
    version = uuid.uuid4().hex
    rows = df.repartition(buckets, key).write.bucketBy(buckets, key)
    rows.option("path", os.path.join(store, name, version)).saveAsTable(_catalog_name(version))
    tables = json.loads(read_commit(spark, store) or "{}")
    write_commit(spark, store, json.dumps(tables | {name: {"version": version, "key": key, "buckets": buckets}}))


def read_buckets(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Table ``name`` of a store.  The session's catalog learns of its buckets if it doesn't know them yet."""
    tables = json.loads(read_commit(spark, store) or "{}")
    if name not in tables:
        raise ValueError(f"no table {name} in {store}")
    table = _catalog_name(tables[name]["version"])
    if not spark.catalog.tableExists(table):
        path = os.path.join(store, name, tables[name]["version"])
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY (`{tables[name]['key']}`) "
                  f"INTO {tables[name]['buckets']} BUCKETS LOCATION '{place}'")
    return spark.table(table)


def _catalog_name(version: str) -> str:
    return f"buckets_{version}"
