"""Exact nearest neighbour on the sphere without comparing all pairs.

Points become unit vectors and are sorted along a space-filling curve. A point's
neighbours on the curve are usually near in space too, and the closer one gives
an upper limit for the distance to its nearest neighbour. The point then looks
only at the grid cells around it whose size is that limit, rounded up to a power
of two: the nearest neighbour must be in one of them. Points in dense places get
small cells and points in empty places large ones.

Identical coordinates are collapsed first, so a location shared by many entities
costs one row.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indicata.functions.columns import haversine_distance
from indicata.settings import checkpoint

OFFSETS = list(itertools.product((-1, 0, 1), repeat=3))
#: Bits of the curve for each axis, and the smallest cell as a power of two (under a metre on the Earth).
CURVE_BITS, FINEST = 20, -24


def _unit_vector(lat: str, lon: str):
    la, lo = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)


def _spread_bits(value: Column) -> Column:
    """Put two zero bits between neighbouring bits of a 21-bit number."""
    for shift, mask in ((32, 0x1F00000000FFFF), (16, 0x1F0000FF0000FF), (8, 0x100F00F00F00F00F), (4, 0x10C30C30C30C30C3), (2, 0x1249249249249249)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def curve_position(x: Column, y: Column, z: Column) -> Column:
    """Position of a unit vector on a Z-order curve through the cube around the sphere."""
    axes = [_spread_bits(F.floor((a + 1) * 2 ** (CURVE_BITS - 1)).cast("long")) for a in (x, y, z)]
    return axes[0].bitwiseOR(F.shiftleft(axes[1], 1)).bitwiseOR(F.shiftleft(axes[2], 2))


def _chord(*other: Column) -> Column:
    return F.sqrt(sum(F.pow(F.col(a) - b, 2) for a, b in zip(("_x", "_y", "_z"), other)))


def _cells() -> list[Column]:
    size = F.pow(F.lit(2.0), F.col("_level"))
    return [F.floor(F.col(a) / size).alias(c) for a, c in (("_x", "_cx"), ("_y", "_cy"), ("_z", "_cz"))]


def nearest_neighbors(points: DataFrame, key: str, lat: str, lon: str) -> DataFrame:
    """For each point, the other point nearest by great-circle distance.

    ``points`` holds one row per key with non-NULL coordinates in degrees.
    Returns ``key``, ``nearest_<key>`` and ``distance_km``; ties go to the
    smaller key. Empty when fewer than two points exist.
    """
    near = f"nearest_{key}"
    located = points.select(F.col(key).alias("_key"), F.col(lat).alias("_lat"), F.col(lon).alias("_lon"))
    by_key = Window.partitionBy("_lat", "_lon").orderBy("_key")
    lowest = located.withColumn("_n", F.row_number().over(by_key)).where("_n <= 2").groupBy("_lat", "_lon").agg(
        F.min("_key").alias("_k1"), F.max("_key").alias("_k2"))
    x, y, z = _unit_vector("_lat", "_lon")
    locations = checkpoint(lowest.select("*", x.alias("_x"), y.alias("_y"), z.alias("_z")))
    # Keys that share a location: the nearest is the smallest other key there, at distance 0.
    shared = located.join(locations.where("_k1 != _k2"), ["_lat", "_lon"]).select(
        F.col("_key").alias(key), F.when(F.col("_key") == F.col("_k1"), F.col("_k2")).otherwise(F.col("_k1")).alias(near),
        F.lit(0.0).alias("distance_km"))

    curve = curve_position(F.col("_x"), F.col("_y"), F.col("_z"))
    sliced = locations.withColumn("_at", curve).repartitionByRange("_at", "_k1").withColumn("_slice", F.spark_partition_id())
    along = Window.partitionBy("_slice").orderBy("_at", "_k1")
    beside = [_chord(*[shift(c).over(along) for c in ("_x", "_y", "_z")]) for shift in (F.lag, F.lead)]
    limit = F.coalesce(F.least(*beside), F.lit(2.0)) * (1 + 1e-9) + 1e-12
    level = F.greatest(F.ceil(F.log2("_limit")), F.lit(FINEST)).cast("int")
    queries = checkpoint(sliced.withColumn("_limit", limit).withColumn("_level", level).where("_k1 = _k2")
                         .select("_k1", "_lat", "_lon", "_x", "_y", "_z", "_limit", "_level"))
    levels = [r[0] for r in queries.select("_level").distinct().collect()]  # at most one for each power of two

    offsets = F.explode(F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(o, "abc")]) for o in OFFSETS])).alias("_o")
    probes = queries.select("*", *_cells()).select("*", offsets).select(
        "_k1", "_lat", "_lon", "_x", "_y", "_z", "_limit", "_level",
        *[(F.col(c) + F.col(f"_o.{o}")).alias(c) for c, o in (("_cx", "a"), ("_cy", "b"), ("_cz", "c"))])
    grid = locations.select("*", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("_level")).select("*", *_cells()).select(
        F.col("_k1").alias("_ck"), F.col("_lat").alias("_clat"), F.col("_lon").alias("_clon"),
        F.col("_x").alias("_px"), F.col("_y").alias("_py"), F.col("_z").alias("_pz"), "_level", "_cx", "_cy", "_cz")
    pairs = probes.join(grid, ["_level", "_cx", "_cy", "_cz"]).where(
        (F.col("_ck") != F.col("_k1")) & (_chord(F.col("_px"), F.col("_py"), F.col("_pz")) <= F.col("_limit")))
    best = pairs.groupBy("_k1").agg(F.min(F.struct(haversine_distance("_lat", "_lon", "_clat", "_clon", "km").alias("_km"), "_ck")).alias("_b"))
    return shared.union(best.select(F.col("_k1").alias(key), F.col("_b._ck").alias(near), F.col("_b._km").alias("distance_km")))
