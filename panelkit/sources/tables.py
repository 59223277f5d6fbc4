"""Named input tables of one data folder (one Parquet dataset per table name)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy access to the Parquet tables stored under one folder.

    ``Tables(spark, folder).rais_estab`` reads ``folder/rais_estab.parquet``.  Reads are
    lazy, so Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    def stream_path(self, name: str) -> str:
        """A path the file stream source accepts for a table stored as one file or a folder.

        The stream source lists a directory or a glob, never a bare file; a one-character
        class glob matches exactly the table's own name in either layout.
        """
        base = self.path(name)
        return f"{base[:-1]}[{base[-1]}]"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
