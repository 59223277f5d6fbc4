"""File readers for the formats the source systems deliver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The registry files are Latin-1; Spark names that charset ISO-8859-1.
LATIN1 = "ISO-8859-1"


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet dataset, optionally only some columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def select_by_position(df: DataFrame, layout: Mapping[int, str]) -> DataFrame:
    """Pick columns by their position in a fixed layout and give them names."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`").alias(name) for i, name in sorted(layout.items())])


def read_positional_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    layout: Mapping[int, str],
    width: int | None = None,
    sep: str = ";",
    encoding: str = LATIN1,
) -> DataFrame:
    """Read a headerless delimited text layout and keep only the fields in ``layout``.

    Every field is read as text through an explicit all-string schema as wide as the
    layout (``width``), so no inference pass runs; quotes escape by doubling, so a field
    ending in a backslash does not swallow its delimiter.  Empty fields become null.
    """
    width = width or (max(layout) + 1)
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType(), True) for i in range(width)])
    df = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", "false")
        .option("encoding", encoding)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(*[F.col(f"_c{i}").alias(name) for i, name in sorted(layout.items())])


def read_shards(
    spark: SparkSession,
    pattern: str,
    layout: Mapping[int, str],
    width: int | None = None,
    sep: str = ";",
    encoding: str = LATIN1,
) -> DataFrame:
    """Read every present shard matching a glob as one table; absent shards are skipped.

    A glob resolves only to files that exist, so a missing shard neither fails the
    planning step nor the scan.  All shards become input splits of one parallel scan.
    """
    return read_positional_csv(spark, pattern, layout, width=width, sep=sep, encoding=encoding)


def split_lines(lines: DataFrame, column: str, layout: Mapping[int, str], width: int, sep: str = ";",
                encoding: str = LATIN1, keep: Sequence[str] = ()) -> DataFrame:
    """Split lines of a delimited text layout, held as bytes in ``column``, and keep the fields
    in ``layout``.

    Quotes escape by doubling and a backslash is an ordinary character.  Fields that are empty
    or missing from a line cut short are null; every line gives one row.  The columns ``keep`` of
    ``lines`` stay in front.
    """
    schema = ", ".join(f"_c{i} string" for i in range(width))
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    fields = lines.select(*keep, F.from_csv(F.decode(column, encoding), schema, options).alias("f"))
    return fields.select(*keep, *[F.nullif(F.col(f"f._c{i}"), F.lit("")).alias(name) for i, name in sorted(layout.items())])


def read_csv_with_preamble(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    skip_lines: int = 1,
    sep: str = ",",
    rename: Mapping[str, str] | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Read a CSV export that starts with title lines before its header.

    Statistics portals export small files with a title line, then the header, then data.
    Each file is read whole, split into numbered lines, and the first ``skip_lines`` lines
    plus the header are dropped by position, so a data row that happens to look like a
    title is kept.  The rest is parsed by ``from_csv`` against ``schema``; blank lines give
    no rows and a trailing delimiter only adds an ignored empty field.
    """
    files = spark.read.option("encoding", encoding).text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    body = lines.where(F.col("pos") > skip_lines).where(F.length(F.trim("line")) > 0)
    parsed = body.select(F.from_csv("line", schema.simpleString(), {"sep": sep}).alias("r")).select("r.*")
    if rename:
        parsed = parsed.withColumnsRenamed(dict(rename))
    return parsed


def read_odata(spark: SparkSession, path: str, element_schema: T.StructType) -> DataFrame:
    """Flatten JSON response envelopes ``{"value": [...]}`` into one row per element.

    The envelope is read with an explicit schema; an envelope without ``value``, a null
    ``value`` or an empty list yields no rows.
    """
    schema = T.StructType([T.StructField("value", T.ArrayType(element_schema), True)])
    env = spark.read.schema(schema).option("multiLine", "true").json(path)
    return env.select(F.explode("value").alias("e")).select("e.*")
