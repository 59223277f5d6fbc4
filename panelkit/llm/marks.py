"""A filter of fixed size that ends most unwanted rows where they are scanned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 1 << 26


def keep_marked(rows: DataFrame, wanted: DataFrame, keys: list[str], marked: bool = True) -> DataFrame:
    """The rows whose ``keys`` occur in ``wanted``, and a few others; without ``marked`` the rest.

    Every wanted key sets one of MARK_BITS bits.  They are broadcast as up to a million 64-bit
    words, whatever the number of keys, so no row is shuffled.  With more keys more other rows
    pass, which costs work but must not change the caller's result."""
    place = F.xxhash64(*keys).bitwiseAND(F.lit(MARK_BITS - 1))
    words = wanted.select(place.alias("mark_place")).groupBy(F.shiftright("mark_place", 6).alias("mark_word"))
    words = words.agg(F.expr("bit_or(shiftleft(1L, cast(mark_place & 63 as int)))").alias("mark_bits"))
    placed = rows.withColumn("mark_place", place).withColumn("mark_word", F.shiftright("mark_place", 6))
    found = F.expr("coalesce(getbit(mark_bits, cast(mark_place & 63 as int)), 0) = 1")
    return placed.join(F.broadcast(words), "mark_word", "left").where(found if marked else ~found).select(rows.columns)
