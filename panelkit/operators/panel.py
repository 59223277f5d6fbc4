"""Balanced panels: grids of axes, alignment to the grid, totals, running stocks, audits.

A grid is built by exploding axis arrays on the distinct units, never by a cross join:
fixed axes (sector labels, a fixed year range) are literal arrays, and observed axes are
scalar subqueries (``collect_set`` of the axis, computed once and shipped to every task as
a value), so the only data-sized input of a grid is the distinct unit list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def observed_axis(df: DataFrame, col: str) -> Column:
    """Sorted distinct values of ``col`` as a scalar-subquery array column."""
    return df.select(F.sort_array(F.collect_set(col))).scalar()


def literal_axis(values: Sequence) -> Column:
    return F.array(*[F.lit(v) for v in values])


def grid(units: DataFrame, axes: Mapping[str, Column | Sequence]) -> DataFrame:
    """Cartesian grid of ``units`` rows with every axis value, by successive explodes.

    ``axes`` maps a column name to a literal list or an array column (for example
    :func:`observed_axis`).  Row count is ``units x prod(len(axis))``.
    """
    out = units
    for name, values in axes.items():
        arr = values if isinstance(values, Column) else literal_axis(values)
        out = out.withColumn(name, F.explode(arr))
    return out


def balance(grid_df: DataFrame, data: DataFrame, keys: Sequence[str], fill: Mapping[str, object], fill_nulls: bool = False) -> DataFrame:
    """Align ``data`` to ``grid_df``: rows outside the grid are dropped, and cells with no
    row get the ``fill`` values.

    Keys are compared null-safe.  Existing nulls in ``data`` stay null unless ``fill_nulls`` is set.  ``data``
    must hold one row per cell; a repeated cell stops the job with an error that names it."""
    keys = list(keys)
    values = [c for c in data.columns if c not in keys]
    # Rows of a cell come together in one group, so counting them costs no further shuffle.
    cells = data.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"), F.first(F.struct(*values) if values else F.lit(True)).alias("__values"))
    text = F.concat(F.lit("repeated cell: "), F.to_json(F.struct(*keys)))
    cells = cells.withColumn("__present", F.when(F.col("__rows") > 1, F.raise_error(text).cast("boolean")).otherwise(F.lit(True)))
    renamed = cells.select(*[F.col(k).alias(f"__key_{k}") for k in keys], "__present", "__values")
    same = [F.col(k).eqNullSafe(F.col(f"__key_{k}")) for k in keys]
    joined = grid_df.join(renamed, same, "left")
    added = ~F.coalesce("__present", F.lit(False))
    out = []
    for c in values:
        value = F.col("__values").getField(c)
        if c in fill:
            default = F.lit(fill[c]).cast(data.schema[c].dataType)
            value = F.coalesce(value, default) if fill_nulls else F.when(added, default).otherwise(value)
        out.append(value.alias(c))
    return joined.select(*grid_df.columns, *out)


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: Column, name: str) -> DataFrame:
    """Cumulative sum of ``value`` within ``keys`` up to and including the current ``order``.

    The window is partitioned by the unit keys only, so each task holds whole unit series
    (bounded by the number of periods per unit)."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def add_total(df: DataFrame, unit_keys: Sequence[str], dim: str, values: Sequence[str], label: str = "Total") -> DataFrame:
    """Append one ``label`` row per ``unit_keys`` group with ``values`` summed over ``dim``."""
    totals = df.groupBy(*unit_keys).agg(*[F.sum(v).alias(v) for v in values]).withColumn(dim, F.lit(label))
    return df.select(*unit_keys, dim, *values).unionByName(totals.select(*unit_keys, dim, *values))


def audit_balance(df: DataFrame, grid_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Cells of ``grid_df`` that ``df`` misses (``missing``, 0 rows) or repeats
    (``duplicate``, with the row count).  Rows of ``df`` outside the grid are ignored."""
    keys = list(keys)
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_linhas"))
    joined = grid_df.select(*keys).join(counts, keys, "left")
    return joined.where(F.col("n_linhas").isNull() | (F.col("n_linhas") > 1)).select(
        *keys,
        F.when(F.col("n_linhas").isNull(), F.lit("missing")).otherwise(F.lit("duplicate")).alias("problema"),
        F.coalesce(F.col("n_linhas"), F.lit(0).cast("long")).alias("n_linhas"),
    )
