"""Mixing sources to target shares by repeating and leaving out whole documents.

The rates at which documents enter the mix are those closest (in relative entropy, words as
weights) to taking every document once, among all that give each source its target of words.
They are exponentials of the dual variables of the word constraints.  The sources do not
overlap, so the dual's Hessian is diagonal and every source takes its own Newton steps, all in
one column expression over the table of sources.  Rates are then rounded to whole copies: one
pass over the sizes that occur in a source settles how many documents of each size get a copy
more, so what rounding leaves over is carried through the whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint
from panelkit.sources import Tables

WORD = r"[^\x20\x09-\x0D]+"
LANE_ROWS = 4000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): ``share`` of all words dealt by weight, where no
    source gets more than ``most`` times its size and the excess goes to the others by weight.

    Weights repeat over the sources in code-point order, null last.  Sorted by size per weight,
    the sources that reach their limit come first; the level of the others follows from sums
    over the ones before and behind.  One task orders this table, which has a row per source.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    ranked = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    filled = F.coalesce(F.sum("limit").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    behind = F.sum("weight").over(ranked.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * float(share) - filled) / behind
    table = table.withColumn("level", level)
    reached = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(reached * F.col("weight"), F.col("limit")))
    return table.select("source", "source_size", target.alias("target"))


def newton_rate(size: Column, target: Column, steps: int = 64) -> Column:
    """exp(dual) where Newton's steps on ``size * exp(dual) - target * dual`` end."""
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), F.lit(0.0), lambda x, _: x - 1.0 + target / (size * F.exp(x)))
    return F.when((size > 0) & (target > 0), F.exp(dual)).otherwise(F.lit(0.0))


def round_copies(table: pa.Table) -> pa.Table:
    """Whole copies for the documents of a source, given how many there are (``n``) of each size
    and lane: all get ``least`` copies, and ``more`` of them one more.  The words that rounding
    adds or leaves out are carried on from the longest size to the shortest."""
    table = table.sort_by([("size", "descending"), ("lane", "ascending")])
    least, more, carried = np.zeros(table.num_rows, np.int64), np.zeros(table.num_rows, np.int64), 0.0
    for at, (size, n, rate) in enumerate(zip(*(table[name].to_pylist() for name in ("size", "n", "rate")))):
        if not size:
            continue
        low, high = int(np.floor(rate + 1e-9)), int(np.ceil(rate - 1e-9))
        carried += rate * size * n
        copies = min(high * n, max(low * n, round(carried / size)))
        carried -= copies * size
        least[at], more[at] = low, copies - low * n
    return table.drop_columns(["n", "rate"]).append_column("least", pa.array(least)).append_column("more", pa.array(more))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) of every row; ``taken`` counts the
    words that the mix takes from it, repeats included.

    Null texts have size 0 and give nothing.  Null is a source of its own.  Rows that repeat an
    id are mixed on their own.  The result depends on the rows alone, not on their order.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rows = reliable_checkpoint(rows)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, weights, share, most)
    targets = reliable_checkpoint(targets.withColumn("rate", newton_rate(F.col("source_size"), F.col("target"))))
    # Sizes that very many documents of a source have are dealt into lanes.
    crowds = rows.groupBy("source", "size").count().where(F.col("count") > LANE_ROWS)
    crowds = crowds.select(F.col("source").alias("own"), F.col("size").alias("own_size"), F.ceil(F.col("count") / LANE_ROWS).alias("lanes"))
    dealt = rows.join(F.broadcast(crowds), F.col("source").eqNullSafe(F.col("own")) & (F.col("size") == F.col("own_size")), "left")
    order = F.xxhash64("doc_id", "size")
    dealt = dealt.select("doc_id", "source", "size", order.alias("order"), F.coalesce(F.pmod(order, "lanes"), F.lit(0)).alias("lane"))
    cells = dealt.groupBy("source", "size", "lane").agg(F.count("*").alias("n"))
    rated = cells.join(targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own"))).drop("own")
    kinds = {field.name: field.dataType.simpleString() for field in rated.schema}
    schema = ", ".join(f"{name} {kinds[name]}" for name in rated.columns if name not in ("n", "rate")) + ", least bigint, more bigint"
    rounded = rated.groupBy("source").applyInArrow(round_copies, schema)
    rounded = rounded.withColumnsRenamed({"source": "own", "size": "own_size", "lane": "own_lane"})
    place = F.row_number().over(Window.partitionBy("source", "size", "lane").orderBy("order"))
    same = F.col("source").eqNullSafe(F.col("own")) & (F.col("size") == F.col("own_size")) & (F.col("lane") == F.col("own_lane"))
    taken = F.col("size") * (F.col("least") + (F.col("place") <= F.col("more")).cast("int"))
    return dealt.withColumn("place", place).join(rounded, same).select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def document_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    return mix_sources(Tables(spark, folder).documents).select("doc_id", "size", "source_size", "target", "taken")
