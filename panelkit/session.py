"""Session helpers: a tuned local session for command-line runs and checkpoint handling."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "panelkit", shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and the UI switched off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, configuring it from ``spark.checkpoint.dir``.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``; the
    library never invents one there.  Only a local-mode session without the setting (tests,
    single-machine runs) gets a fresh private temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for iterative jobs on a cluster")
        configured = tempfile.mkdtemp(prefix="panelkit-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


# Paths made since each open ``intermediates_removed`` began.
_made: list[list[str]] = []


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A path in the reliable checkpoint folder that nothing else uses."""
    path = os.path.join(ensure_checkpoint_dir(spark), f"{kind}-{uuid.uuid4().hex}")
    for paths in _made[-1:]:
        paths.append(path)
    return path


def _delete(spark: SparkSession, path: str) -> None:
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)


@contextmanager
def intermediates_removed(spark: SparkSession) -> Iterator[None]:
    """Delete, at the end, what is written to fresh paths of the checkpoint folder in between.

    Write results elsewhere before the end: DataFrames that read an intermediate table fail afterwards."""
    _made.append([])
    try:
        yield
    finally:
        for path in _made.pop():
            _delete(spark, path)


def reliable_checkpoint(df):
    """Materialise ``df`` as a Parquet table in the reliable checkpoint folder and read it
    back, cutting its lineage.

    Reading the written files gives the planner size estimates from the files themselves.
    A checkpointed plan keeps its origin's estimate, and an inner join's estimate is the
    product of its inputs', so in a loop that joins its state with itself every round the
    estimate's digits multiply each round until planning stalls."""
    spark = df.sparkSession
    path = fresh_path(spark, "table")
    df.write.parquet(path)
    return spark.read.parquet(path)


class LoopTable:
    """The state of a loop, written like a reliable checkpoint in each round.  The table of the
    round before is then deleted, so what is derived from it must not be used any more."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path: str | None = None

    def write(self, df):
        path = fresh_path(self.spark, "round")
        df.write.parquet(path)
        if self.path:
            _delete(self.spark, self.path)
        self.path = path
        return self.spark.read.parquet(path)
