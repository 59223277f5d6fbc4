"""Exact global ranking without a single-partition window, quantile bins and arms.

``global_rank`` numbers all rows 1..n in a total order.  Spark's range partitioning cuts the
rows into ranges, each range is ranked by its own window, and the number of rows before the
range is added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.session import reliable_checkpoint


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank", rows_per_range: int = 100_000) -> tuple[DataFrame, int]:
    """Add ``rank_col`` = 1-based position of each row in ascending ``order`` over the whole
    frame, and return the row count too.  Rows equal in all ``order`` columns get consecutive
    ranks in an arbitrary order.  The number of ranges grows with the rows, so each task ranks
    about ``rows_per_range`` of them at any size."""
    n = df.count()
    ranges = max(1, math.ceil(n / rows_per_range))
    # Written once, so that every later read sees the same ranges.
    placed = reliable_checkpoint(df.repartitionByRange(ranges, *order).withColumn("__range", F.spark_partition_id()))
    within = Window.partitionBy("__range").orderBy(*order)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select("__range", F.coalesce(F.sum("__size").over(before), F.lit(0)).alias("__offset"))
    ranked = placed.withColumn(rank_col, F.row_number().over(within)).join(offsets, "__range")
    return ranked.withColumn(rank_col, F.col(rank_col) + F.col("__offset")).drop("__range", "__offset"), n


def quantile_probabilities(k: int) -> list[float]:
    """The k-quantile probabilities p_j = (j * (1/k) * 100) / 100 in double precision, the
    rounding that quantile cutting by rank uses."""
    return [(j * (1.0 / k) * 100) / 100 for j in range(1, k)]


def quantile_bin(rank: Column, n: Column, k: int) -> Column:
    """Bin 1..k of rank r among n rows: 1 + #{j : r > 1 + (n - 1) p_j}."""
    terms = [F.when(rank > F.lit(1.0) + (n - F.lit(1)).cast("double") * F.lit(p), F.lit(1)).otherwise(F.lit(0))
             for p in quantile_probabilities(k)]
    total = F.lit(1)
    for t in terms:
        total = total + t
    return total


def extreme_arm(rank: Column, n: Column, k: int) -> Column:
    """0 for the lowest of k bins, 1 for the highest, null in between, for a null rank or
    when n is 1."""
    b = quantile_bin(rank, n, k)
    valid = rank.isNotNull() & (n > 1)
    return F.when(valid & (b == 1), F.lit(0)).when(valid & (b == k), F.lit(1)).cast("int")
