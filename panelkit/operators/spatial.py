"""Great-circle proximity joins without all-pairs comparisons.

Points are mapped to 3-D Cartesian coordinates on the sphere and bucketed into cubes.
Two points closer than ``km`` along the sphere are closer than ``km`` in a straight line
(a chord never exceeds its arc), so their cube indices differ by at most one on every
axis when the cube side is ``km``: one side is expanded to its 27 neighbouring cubes,
equi-joined on the cube index, and the exact spherical distance is applied as the join
condition.  This holds everywhere on the sphere, the poles and the date line included.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.scalar import EARTH_RADIUS_KM, great_circle_km
from panelkit.session import reliable_checkpoint

_OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))


def with_cartesian(df: DataFrame, lon: str, lat: str, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    k = math.pi / 180.0
    a, b = F.col(lat) * k, F.col(lon) * k
    return df.withColumns({
        "__x": F.lit(radius) * F.cos(a) * F.cos(b),
        "__y": F.lit(radius) * F.cos(a) * F.sin(b),
        "__z": F.lit(radius) * F.sin(a),
    })


def _cells(df: DataFrame, side: float, prefix: str) -> DataFrame:
    return df.withColumns({f"{prefix}c{a}": F.floor(F.col(f"__{a}") / F.lit(side)) for a in "xyz"})


def _neighbours(df: DataFrame, side: float) -> DataFrame:
    """Each row once per neighbouring cube (27 rows, its own cube included)."""
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in _OFFSETS])
    base = _cells(df, side, "__")
    return base.withColumn("__o", F.explode(offsets)).withColumns({
        "__kx": F.col("__cx") + F.col("__o.dx"), "__ky": F.col("__cy") + F.col("__o.dy"),
        "__kz": F.col("__cz") + F.col("__o.dz"),
    }).drop("__o", "__cx", "__cy", "__cz")


def _close_places(left: DataFrame, right: DataFrame, km: float, lon: str, lat: str, radius: float) -> DataFrame:
    """(llon, llat, rlon, rlat, km) of all distinct locations of both sides closer than ``km``."""
    lp, rp = (df.select(F.col(lon).alias(f"__{side}lon"), F.col(lat).alias(f"__{side}lat")).distinct()
              for df, side in ((left, "l"), (right, "r")))
    lp = _neighbours(with_cartesian(lp, "__llon", "__llat", radius), km).drop("__x", "__y", "__z")
    rp = _cells(with_cartesian(rp, "__rlon", "__rlat", radius), km, "__").drop("__x", "__y", "__z")
    rp = rp.withColumnsRenamed({"__cx": "__kx", "__cy": "__ky", "__cz": "__kz"})
    dist = great_circle_km(F.col("__llon"), F.col("__llat"), F.col("__rlon"), F.col("__rlat"), radius)
    met = lp.join(rp, ["__kx", "__ky", "__kz"]).withColumn("__km", dist).where(F.col("__km") < F.lit(km))
    return met.select("__llon", "__llat", "__rlon", "__rlat", "__km")


def pairs_within(left: DataFrame, right: DataFrame, km: float, lon: str = "longitude", lat: str = "latitude",
                 how: str = "inner", radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows strictly closer than ``km`` on the sphere.

    Distances are taken between distinct locations, and the rows there joined back as members, so
    a crowd at one point is compared once.  Rows without coordinates pair with nothing.

    Output columns are the left columns prefixed ``l_``, the right ones prefixed ``r_``
    and ``km``.  With ``how='left_semi'`` only left rows with some close right row are
    returned (their own columns, no pairs are materialised)."""
    places = _close_places(left, right, km, lon, lat, radius)
    lp = left.select(*[F.col(c).alias(f"l_{c}") for c in left.columns])
    at_left = (F.col(f"l_{lon}") == F.col("__llon")) & (F.col(f"l_{lat}") == F.col("__llat"))
    if how == "left_semi":
        return lp.join(places, at_left, "left_semi").select(*[F.col(f"l_{c}").alias(c) for c in left.columns])
    rp = right.select(*[F.col(c).alias(f"r_{c}") for c in right.columns])
    at_right = (F.col(f"r_{lon}") == F.col("__rlon")) & (F.col(f"r_{lat}") == F.col("__rlat"))
    return lp.join(places, at_left).join(rp, at_right).select(*lp.columns, *rp.columns, F.col("__km").alias("km"))


def nearest_within_levels(queries: DataFrame, candidates: DataFrame, query_id: str, cand_id: str,
                          lon: str = "longitude", lat: str = "latitude", start_km: float = 30.0,
                          growth: float = 4.0, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """For every query point the nearest candidate (ties by smallest candidate id) and its
    great-circle distance; null when there are no candidates.  Returns the query id and
    coordinates with ``nearest_id`` and ``km``.

    The search runs over coarser and coarser cube levels (side ``start_km * growth**L``).
    A query is settled at the first level whose best candidate lies closer (in a straight
    line) than the cube side, because every closer candidate shares a neighbouring cube.
    Only unsettled queries go on, and each level's pending set is checkpointed, so the
    lineage stays short and a lost executor recomputes one level only.  The search runs over
    distinct locations on both sides, so a crowd at one point costs a single search."""
    place = ["__qlon", "__qlat"]
    q = queries.select(F.col(query_id).alias("__qid"), F.col(lon).alias("__qlon"), F.col(lat).alias("__qlat")).distinct()
    c = candidates.groupBy(F.col(lon).alias("__clon"), F.col(lat).alias("__clat")).agg(F.min(cand_id).alias("__cid"))
    empty = c.isEmpty()
    found = q.select(*place, F.lit(None).cast(c.schema["__cid"].dataType).alias("__cid"), F.lit(None).cast("double").alias("__km")).limit(0)
    pending = q.select(*place).distinct()
    side = start_km
    while not empty:
        last = side >= 2.0 * radius
        lx = _neighbours(with_cartesian(pending, "__qlon", "__qlat", radius), side).withColumnsRenamed(
            {"__x": "__qx", "__y": "__qy", "__z": "__qz"})
        rx = _cells(with_cartesian(c, "__clon", "__clat", radius), side, "__").withColumnsRenamed(
            {"__x": "__rx", "__y": "__ry", "__z": "__rz", "__cx": "__kx", "__cy": "__ky", "__cz": "__kz"})
        cand = lx.join(rx, ["__kx", "__ky", "__kz"]).select(
            *place, "__cid",
            great_circle_km(F.col("__qlon"), F.col("__qlat"), F.col("__clon"), F.col("__clat"), radius).alias("__km"),
            F.sqrt((F.col("__qx") - F.col("__rx")) ** 2 + (F.col("__qy") - F.col("__ry")) ** 2
                   + (F.col("__qz") - F.col("__rz")) ** 2).alias("__chord"),
        )
        best = cand.groupBy(*place).agg(F.min(F.struct("__km", "__cid", "__chord")).alias("__b"))
        done = best.where(F.lit(last) | (F.col("__b.__chord") < F.lit(side))).select(
            *place, F.col("__b.__cid").alias("__cid"), F.col("__b.__km").alias("__km"))
        done = reliable_checkpoint(done)
        found = found.unionByName(done)
        pending = reliable_checkpoint(pending.join(done, place, "left_anti"))
        if last or pending.isEmpty():
            break
        side *= growth
    return q.join(found, place, "left").select(
        F.col("__qid").alias(query_id), F.col("__qlon").alias(lon), F.col("__qlat").alias(lat),
        F.col("__cid").alias("nearest_id"), F.col("__km").alias("km"))


def arm_units(table: DataFrame, arm: str) -> DataFrame:
    """Distinct (id, coordinates, arm) units of a master table."""
    return table.select("id_municipio", "longitude", "latitude", F.col(arm).alias("__arm")).distinct()


def close_control_ids(table: DataFrame, arm: str, km: float) -> DataFrame:
    """Ids of control units (arm 0) strictly closer than ``km`` to some treated unit (arm 1),
    regions ignored."""
    units = arm_units(table, arm)
    controls = units.where(F.col("__arm") == 0).select("id_municipio", "longitude", "latitude")
    treated = units.where(F.col("__arm") == 1).select("longitude", "latitude")
    return pairs_within(controls, treated, km, how="left_semi").select("id_municipio").distinct()


def spatial_buffer(table: DataFrame, arm: str, km: float = 30.0) -> DataFrame:
    """Remove controls within ``km`` of any treated unit, then rows with no arm.  Treated
    rows are never removed, and with no close control nothing is removed."""
    close = close_control_ids(table, arm, km).withColumn("__close", F.lit(True))
    flagged = table.join(close, "id_municipio", "left")
    keep = F.col(arm).isNotNull() & ~((F.col(arm) == 0) & F.coalesce(F.col("__close"), F.lit(False)))
    return flagged.where(keep).select(*table.columns)
