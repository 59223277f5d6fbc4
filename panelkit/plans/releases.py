"""What a new release of the business register changes against the loaded one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources import Tables, split_lines
from panelkit.sources.files import LATIN1

QUOTED = '"([^"]|"")*"'


def release_fields(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The fields of a release's text lines: empty ones are empty text, and those that a line cut
    short lacks are null.  They leave through a generator, so that filters on them don't split the line again."""
    marks = F.regexp_replace(F.decode("linha", LATIN1), QUOTED, "")
    counted = lines.withColumn("__fields", F.length(marks) - F.length(F.replace(marks, F.lit(";"), F.lit(""))) + 1)
    split = split_lines(counted, "linha", dict(enumerate(columns)), len(columns), keep=["__fields"])
    fields = [F.when(F.col("__fields") > place, F.coalesce(c, F.lit(""))).alias(c) for place, c in enumerate(columns)]
    return split.select(F.inline(F.array(F.struct(*fields))))


def changed_records(loaded: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """(key, mudanca, campos) of the records that differ between two releases with the same columns.

    A record is all rows with one key; rows without a full key don't count.  It is ``nova`` or ``removida`` if
    only one release has it, and ``alterada`` if a column's set of values differs; ``campos`` then names those
    columns in order.  A null in ``new`` is no value, and a column without values isn't compared.  Both releases
    meet in one shuffle on the key, and equal rows are merged before it."""
    key = list(key)
    columns = [c for c in loaded.columns if c not in key]
    old = loaded.select(*[F.coalesce(c, F.lit("")).alias(c) for c in loaded.columns], F.lit(False).alias("__new"))
    both = old.unionByName(new.select(*loaded.columns, F.lit(True).alias("__new")))
    full = both.where(" and ".join(f"`{k}` <> ''" for k in key))
    fields = F.array(*columns)
    records = full.groupBy(*key).agg(F.collect_set(F.when(~F.col("__new"), fields)).alias("__before"), F.collect_set(F.when(F.col("__new"), fields)).alias("__after"))

    def values(rows: str, place: Column) -> Column:
        return F.sort_array(F.array_distinct(F.array_compact(F.transform(rows, lambda row: row[place]))))

    def changed(_: Column, place: Column) -> Column:
        before, after = values("__before", place), values("__after", place)
        return (F.size(before) > 0) & (F.size(after) > 0) & (before != after)

    in_old, in_new = F.size("__before") > 0, F.size("__after") > 0
    names = F.when(in_old & in_new, F.filter(F.array(*map(F.lit, columns)), changed)).otherwise(F.array().cast("array<string>"))
    change = F.when(~in_old, "nova").when(~in_new, "removida").when(F.size("campos") > 0, "alterada")
    # The generator keeps the filter below from comparing every record twice.
    compared = records.select(*key, "__before", "__after", F.inline(F.array(F.struct(names.alias("campos")))))
    return compared.select(*key, change.alias("mudanca"), "campos").where("mudanca is not null")


def register_release_changes(simples: DataFrame, establishments: DataFrame, simples_lines: DataFrame, establishment_lines: DataFrame) -> DataFrame:
    """Companies' tax-regime records and establishments that a new release (text lines) adds, removes or alters.

    Establishment files hold the companies whose key ends in the file's number; where a file wasn't delivered,
    its companies' establishments aren't compared."""
    regimes = changed_records(simples, release_fields(simples_lines, simples.columns), ["cnpj_basico"])
    delivered = establishment_lines.select(F.collect_set(F.right("arquivo", F.lit(1)))).scalar()

    def compared(rows: DataFrame) -> DataFrame:
        return rows.where(F.array_contains(delivered, F.right("cnpj_basico", F.lit(1))))

    places = changed_records(compared(establishments), compared(release_fields(establishment_lines, establishments.columns)), ["cnpj_basico", "cnpj_ordem"])
    columns = ["fonte", "cnpj_basico", "cnpj_ordem", "mudanca", "campos"]
    return regimes.select(F.lit("simples").alias("fonte"), "cnpj_basico", F.lit(None).cast("string").alias("cnpj_ordem"), "mudanca", "campos").unionByName(
        places.withColumn("fonte", F.lit("estabelecimentos")).select(*columns))


def register_release_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return register_release_changes(t.simples, t.estabelecimentos, t.simples_text, t.estabelecimentos_text)
