"""Exact copies of whole texts, found by sorting the texts themselves.

Sampled splitters range-partition the rows by the start of the text and a fingerprint; within
a partition Spark's external sort puts equal texts side by side, and full comparisons of
neighbours mark where a new text begins.  Texts with very many copies are spread over several
portions first, and the portions' results are joined by digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HEAD = 32

DOCUMENT_COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM folded WINDOW same AS (PARTITION BY text_sha256)
"""


def fold_case(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", keep: str = "smallest", portion_rows: int = 500) -> DataFrame:
    """For every row: (doc_id, keep_id, group_size, kept, text_sha256).

    Rows are copies when their texts are equal but for the case of A-Z; the one with the
    ``keep`` ("smallest" or "largest") id stays.  Null texts are copies of empty ones.  Of
    rows that repeat both id and text one is kept; a null id stays only among null ids.
    Other columns are ignored, and an empty table gives no rows.
    """
    best, first = (F.min, F.asc_nulls_last) if keep == "smallest" else (F.max, F.desc_nulls_last)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("fingerprint", F.xxhash64(fold_case(F.col("text"))))
    parts = max(1, rows.rdd.getNumPartitions())
    # Never more than 100,000 texts have this many copies, so their list can be broadcast.
    share = max(portion_rows, rows.count() // 100_000)
    crowded = rows.groupBy("fingerprint").count().where(F.col("count") > share)
    crowded = crowded.select("fingerprint", F.ceil(F.col("count") / share).alias("portions"))
    dealt = rows.join(F.broadcast(crowded), "fingerprint", "left").withColumn(
        "portion", F.coalesce(F.pmod(F.xxhash64("doc_id"), "portions"), F.lit(0))
    )
    place = ["head", "fingerprint", "portion"]
    placed = dealt.withColumn("head", F.substring(fold_case(F.col("text")), 1, HEAD)).repartitionByRange(parts, *place)

    folded = placed.withColumn("folded", fold_case(F.col("text")))
    neighbours = Window.partitionBy(*place).orderBy("folded")
    begins = F.coalesce(F.lag("folded").over(neighbours) != F.col("folded"), F.lit(True))
    runs = folded.select("doc_id", *place, "portions", "folded", begins.cast("int").alias("begins"))
    run = F.sum("begins").over(neighbours.rowsBetween(Window.unboundedPreceding, 0))
    runs = runs.select("doc_id", *place, "portions", run.alias("run"), F.sha2("folded", 256).alias("text_sha256"))
    same = Window.partitionBy(*place, "run")
    groups = reliable_checkpoint(
        runs.select(
            "doc_id", "text_sha256", "portion", "portions",
            best("doc_id").over(same).alias("run_keep"),
            F.count("*").over(same).alias("run_size"),
            F.row_number().over(same.orderBy(first("doc_id"))).alias("place"),
        )
    )
    spread = groups.where("portions is not null and place = 1").groupBy("text_sha256")
    whole = spread.agg(best("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"))
    joined = groups.join(F.broadcast(whole), "text_sha256", "left")
    keep_id = F.when(F.col("all_size").isNull(), F.col("run_keep")).otherwise(F.col("all_keep"))
    joined = joined.withColumn("keep_id", keep_id)
    return joined.select(
        "doc_id", "keep_id",
        F.coalesce("all_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def document_copies_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copies among all documents; the latest (largest id) of each group stays."""
    return mark_copies(Tables(spark, folder).documents, keep="largest")
