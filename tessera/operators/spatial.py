"""Rectangle and distance filters and joins over planar points.

Spark plans a join on ``x BETWEEN ...`` or on a distance as a nested-loop or
Cartesian join, which tests every pair.  The joins here turn the condition into
an equi-join on a tile key and apply the exact test only to the pairs that
share a tile:

* **Range join.**  Each rectangle is cut into the tiles it touches at a tile
  level chosen so that it touches at most 256 of them; each point carries its
  tile at every level in use.  A (point, rectangle) pair meets in exactly one
  tile, so no duplicate removal is needed and real duplicate rows survive.
  The tile side doubles per level, so a few huge rectangles do not explode
  into millions of tiles.
* **Distance join.**  Tiles have a side a little above ``d``; the build side is
  copied into its 3x3 block of tiles and the probe side keeps one tile, so a
  pair within ``d`` meets in exactly one tile.

The replicated side is broadcast only when its measured size is below a limit; beyond that the join shuffles both sides on the tile
key, where adaptive execution splits tiles that hold a large share of points.

Distances are ``sqrt(dx*dx + dy*dy)`` in coordinate units; boundaries count as
inside.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.layout import BROADCAST_MAX_BYTES, broadcast_if_small, estimated_bytes

# Tile indexes are clamped to +-2**53 so that floor(v / side) stays exact and
# monotone in v for any finite coordinate.
_TILE_CLAMP = float(2 ** 53)
# A rectangle is cut into at most MAX_SIDE x MAX_SIDE tiles at its level.
MAX_SIDE = 16
# Levels above this use one tile for everything.
MAX_LEVEL = 60
GLOBAL_LEVEL = MAX_LEVEL + 1


def tile_index(v: Column, side: Column | float) -> Column:
    q = v / side
    return F.floor(F.least(F.greatest(q, F.lit(-_TILE_CLAMP)), F.lit(_TILE_CLAMP)))


def distance(x1: Column, y1: Column, x2: Column | float, y2: Column | float) -> Column:
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)


def range_filter(points: DataFrame, min_x: float, min_y: float, max_x: float, max_y: float,
                 x: str = "x", y: str = "y") -> DataFrame:
    """Points inside or on the rectangle; duplicates kept."""
    return points.where(F.col(x).between(F.lit(min_x), F.lit(max_x))
                        & F.col(y).between(F.lit(min_y), F.lit(max_y)))


def distance_filter(points: DataFrame, cx: float, cy: float, d: float, x: str = "x",
                    y: str = "y", out: str = "distance") -> DataFrame:
    """Points within distance ``d`` of ``(cx, cy)``, with the distance in ``out``.

    A bounding box goes first: it is a pair of range predicates that can be
    pushed into a typed scan, and it spares the square root for most rows.
    """
    if math.isnan(d) or d < 0:
        return points.where(F.lit(False)).withColumn(out, F.lit(None).cast("double"))
    pad = d * (1 + 1e-9) + 1e-300
    boxed = range_filter(points, cx - pad, cy - pad, cx + pad, cy + pad, x, y)
    with_d = boxed.withColumn(out, distance(F.col(x), F.col(y), F.lit(cx), F.lit(cy)))
    return with_d.where(F.col(out) <= F.lit(d))


def _side() -> Column:
    return F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))


# Rectangle sides are summarised in 1/64-octave buckets of log2(side), enough
# to know which tile levels the rectangles will use.
_OCTAVE_STEPS = 64


def rect_stats(rects: DataFrame) -> tuple[float | None, list[int]]:
    """One pass over the rectangles: the median positive side and the log2
    buckets of the positive sides."""
    side = _side()
    row = rects.agg(
        F.percentile_approx(F.when(side > 0, side), 0.5, 1000).alias("median"),
        F.collect_set(F.when(side > 0, F.floor(F.log2(side) * _OCTAVE_STEPS))).alias("buckets"),
    ).first()
    return row["median"], [int(b) for b in row["buckets"]]


def _tile_from_median(m: float | None) -> float:
    if m is None or not math.isfinite(m) or m <= 0:
        return 0.01
    return float(m)


def _levels_for(buckets: list[int], base: float) -> list[int]:
    """Every tile level that a rectangle whose side falls in one of ``buckets``
    can be given (a superset, never missing one)."""
    c = math.log2(base * (MAX_SIDE - 2))
    levels = {0}
    for b in buckets:
        for e in (b / _OCTAVE_STEPS, (b + 1) / _OCTAVE_STEPS):
            lv = max(0, math.ceil(e - c))
            levels.add(GLOBAL_LEVEL if lv > MAX_LEVEL else lv)
            if 0 < lv <= MAX_LEVEL + 1:
                levels.add(GLOBAL_LEVEL if lv - 1 > MAX_LEVEL else lv - 1)
    return sorted(levels)


def _rect_level(base: float) -> Column:
    ratio = _side() / F.lit(base * (MAX_SIDE - 2))
    level = F.when(ratio <= 1, F.lit(0)).otherwise(F.ceil(F.log2(ratio)))
    return F.when(level > MAX_LEVEL, F.lit(GLOBAL_LEVEL)).otherwise(level).cast("int")


def _level_side(base: float, level: Column) -> Column:
    return F.lit(base) * F.pow(F.lit(2.0), level.cast("double"))


TILE = ["_lvl", "_tx", "_ty"]


def tiling(rects: DataFrame, tile: float | None = None) -> tuple[float, list[int]]:
    """The side of the smallest tiles and the tile levels that suit ``rects``."""
    median, buckets = rect_stats(rects)
    base = tile if tile is not None else _tile_from_median(median)
    return base, _levels_for(buckets, base)


def with_rect_tiles(rects: DataFrame, base: float) -> DataFrame:
    """``rects`` with a row for each tile that they touch at their level."""
    leveled = rects.withColumn("_lvl", _rect_level(base))
    side = _level_side(base, F.col("_lvl"))
    glob = F.col("_lvl") == GLOBAL_LEVEL
    zero = F.array(F.lit(0).cast("bigint"))
    return (leveled
        .withColumn("_tx", F.explode(F.when(glob, zero).otherwise(
            F.sequence(tile_index(F.col("min_x"), side), tile_index(F.col("max_x"), side)))))
        .withColumn("_ty", F.explode(F.when(glob, zero).otherwise(
            F.sequence(tile_index(F.col("min_y"), side), tile_index(F.col("max_y"), side))))))


def with_point_tiles(points: DataFrame, base: float, levels: list[int], x: str = "x", y: str = "y") -> DataFrame:
    """``points`` with a row for their tile at each of ``levels``."""
    def point_tile(lv: int) -> Column:
        if lv == GLOBAL_LEVEL:
            tx = ty = F.lit(0).cast("bigint")
        else:
            tx = tile_index(F.col(x), base * 2.0 ** lv)
            ty = tile_index(F.col(y), base * 2.0 ** lv)
        return F.struct(F.lit(lv).alias("_lvl"), tx.alias("_tx"), ty.alias("_ty"))

    tiled = points.withColumn("_pt", F.explode(F.array(*[point_tile(lv) for lv in levels])))
    return tiled.select("*", "_pt._lvl", "_pt._tx", "_pt._ty").drop("_pt")


def range_join(rects: DataFrame, points: DataFrame, tile: float | None = None,
               x: str = "x", y: str = "y",
               broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Every (rectangle row, point row) pair with the point inside or on the rectangle.

    ``rects`` needs ``min_x, min_y, max_x, max_y``; ``points`` needs ``x`` and
    ``y``.  Other columns of both sides are carried through; their names must
    not clash.  Planning reads the rectangles for the tile side and levels in use,
    and once more for the size of their tiles, which are broadcast when small;
    the points are read only by the join itself.
    """
    base, levels = tiling(rects, tile)
    tiles = broadcast_if_small(with_rect_tiles(rects, base), broadcast_max_bytes)
    joined = with_point_tiles(points, base, levels, x, y).join(tiles, TILE)
    inside = (F.col(x).between(F.col("min_x"), F.col("max_x"))
              & F.col(y).between(F.col("min_y"), F.col("max_y")))
    return joined.where(inside).drop(*TILE)


def distance_join(probe: DataFrame, build: DataFrame, d: float,
                  probe_xy: tuple[str, str] = ("x", "y"),
                  build_xy: tuple[str, str] = ("bx", "by"),
                  out: str = "distance",
                  broadcast_max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Every (probe row, build row) pair at distance ``<= d``, with the distance.

    The build side is the one copied into 3x3 tiles, so it should be the
    smaller.  Coordinate column names of the two sides must differ.
    """
    px, py = (F.col(c) for c in probe_xy)
    bx, by = (F.col(c) for c in build_xy)
    if math.isnan(d) or d < 0:
        empty = probe.where(F.lit(False)).withColumns(
            {f.name: F.lit(None).cast(f.dataType) for f in build.schema.fields})
        return empty.withColumn(out, F.lit(None).cast("double"))
    small = 9 * estimated_bytes(build) <= broadcast_max_bytes
    if d == 0:
        b = F.broadcast(build) if small else build
        joined = probe.join(b, (px == bx) & (py == by), "inner")
        return joined.withColumn(out, distance(px, py, bx, by))
    side = max(d * 1.001, 1e-9)
    offsets = F.array(*[F.struct(F.lit(i).cast("bigint").alias("i"), F.lit(j).cast("bigint").alias("j"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    copies = (build.withColumn("_o", F.explode(offsets))
              .withColumn("_tx", tile_index(bx, side) + F.col("_o.i"))
              .withColumn("_ty", tile_index(by, side) + F.col("_o.j"))
              .drop("_o"))
    if small:
        copies = F.broadcast(copies)
    tiles = probe.withColumns({"_tx": tile_index(px, side), "_ty": tile_index(py, side)})
    joined = tiles.join(copies, ["_tx", "_ty"], "inner").drop("_tx", "_ty")
    joined = joined.withColumn(out, distance(px, py, bx, by))
    return joined.where(F.col(out) <= F.lit(d))
