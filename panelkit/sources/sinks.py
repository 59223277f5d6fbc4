"""Table writers: overwrite with an empty-result guard, and keyed merges (upserts)."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint


def write_table(df: DataFrame, path: str, skip_empty: bool = False, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> int:
    """Write ``df`` as Snappy Parquet at ``path``, replacing what was there, and return the
    number of rows written.

    With ``skip_empty=True`` an empty result leaves the previous output in place; the rows are
    then written to the checkpoint folder first, so they are computed only once.
    """
    if skip_empty:
        df = reliable_checkpoint(df)
        if df.isEmpty():
            return 0
    written = Observation()
    writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode(mode).option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return written.get["rows"]


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` to the partitioned table at ``path``: partitions that ``df`` has rows for are
    replaced as a whole, the files of all others stay as they are.

    ``df`` must not read from the partitions it replaces; write it elsewhere first."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    fs, where, _ = _hadoop_fs(spark, path)
    return fs.exists(where)


_COMMIT = "_COMMIT-"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _last_commit(spark: SparkSession, folder: str) -> int:
    fs, root, _ = _hadoop_fs(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return max((int(name.removeprefix(_COMMIT)) for name in names if name.startswith(_COMMIT)), default=0)


def read_commit(spark: SparkSession, folder: str) -> str | None:
    """What the last commit in ``folder`` says; None before the first."""
    last = _last_commit(spark, folder)
    if not last:
        return None
    fs, root, jvm = _hadoop_fs(spark, folder)
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(root, f"{_COMMIT}{last:012d}"))
    try:
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()


def write_commit(spark: SparkSession, folder: str, content: str) -> None:
    """Commit one line of ``content``.  Each commit is a new numbered file that appears in one
    rename, and none is ever deleted, so a stop at any moment leaves the last one in force."""
    fs, root, jvm = _hadoop_fs(spark, folder)
    number = _last_commit(spark, folder) + 1
    draft = jvm.org.apache.hadoop.fs.Path(root, f"_draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(root, f"{_COMMIT}{number:012d}")):
        raise RuntimeError(f"another writer committed to {folder}")


def read_versioned(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Read the committed version of a keyed table written by :func:`upsert_table`."""
    version = read_commit(spark, table_path)
    if version is None:
        return None
    return spark.read.parquet(os.path.join(table_path, version))


def upsert_table(spark: SparkSession, updates: DataFrame, table_path: str, keys: Sequence[str]) -> DataFrame:
    """Merge ``updates`` into the keyed table at ``table_path``: insert new keys, replace
    existing ones, keep the rest.

    ``updates`` must already hold one row per key.  The merged table is written as a new
    immutable version folder and then committed by a small numbered file, so a
    failed or repeated run never leaves a half-written table, and re-applying the same
    updates yields the same content.  Returns the committed table.
    """
    keys = list(keys)
    current = read_versioned(spark, table_path)
    if current is None:
        merged = updates
    else:
        kept = current.join(updates.select(*keys), keys, "left_anti")
        merged = kept.unionByName(updates.select(*current.columns))
    version = f"v-{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").parquet(os.path.join(table_path, version))
    write_commit(spark, table_path, version)
    return read_versioned(spark, table_path)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (a max over structs, so
    no per-key sort and a map-side partial aggregate absorbs hot keys)."""
    others = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"__{c}") for c in others]))
    return df.groupBy(*keys).agg(best.alias("__b")).select(*keys, *[F.col(f"__b.__{c}").alias(c) for c in others])
