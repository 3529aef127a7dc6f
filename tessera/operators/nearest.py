"""The nearest site of every point, however far away.

Points and sites are put into square tiles of one size; eight by eight tiles make
one of the next level, up to a level where the sites take few tiles.
The search goes down these levels with pairs of tiles.  A pair gives two proven
bounds from the boxes around what the tiles really hold: how near a site can be,
and how near one must be.  Tiles whose sites can't be nearer than another tile's
must be are left out, so on every level a tile of points keeps only the few
around its nearest site, be that next door or a continent away.

At the end every tile of points knows the sites that can be nearest to one of its
points, and a point looks for its own among these.  Tiles, not points, go through
the search, so its cost depends on the area covered rather than on the number of
points, and points are only moved once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.layout import broadcast_if_small
from tessera.operators.spatial import distance, tile_index
from tessera.session import materialized

FAN = 8
# The search starts on the lowest level where the sites take at most so many tiles.
FIRST = 64
BOX = ["x0", "y0", "x1", "y1"]
PAIR = ["ptx", "pty", "stx", "sty"]


def _boxes(rows: DataFrame, x: str, y: str, side: float) -> DataFrame:
    """``tx, ty`` of each tile that holds rows, with the box around them."""
    return rows.groupBy(tile_index(F.col(x), side).alias("tx"), tile_index(F.col(y), side).alias("ty")).agg(
        F.min(x).alias("x0"), F.min(y).alias("y0"), F.max(x).alias("x1"), F.max(y).alias("y1"))


def _above(c: str, levels: int) -> Column:
    return F.floor(F.col(c) / FAN ** levels)


def _at_level(tiles: DataFrame, level: int, prefix: str) -> DataFrame:
    """Tiles ``level`` levels above ``tiles``, with the tile above each; columns get ``prefix``."""
    up = tiles.groupBy(_above("tx", level).alias("tx"), _above("ty", level).alias("ty")).agg(
        *[(F.min if c in ("x0", "y0") else F.max)(c).alias(c) for c in BOX])
    up = up.select("*", _above("tx", 1).alias("ux"), _above("ty", 1).alias("uy"))
    return up.select(*[F.col(c).alias(prefix + c) for c in up.columns])


def _promising(pairs: DataFrame, *kept: str) -> DataFrame:
    """Pairs of tiles of points and sites that can hold a nearest pair.

    A thousand-millionth of the distance is left for rounding and ties.
    """
    def length(of) -> Column:
        dx, dy = (of(*(F.col(c + a) for c in ("p", "s") for a in ends)) for ends in (("x0", "x1"), ("y0", "y1")))
        return F.sqrt(dx * dx + dy * dy)
    nearest = length(lambda p0, p1, s0, s1: F.greatest(s0 - p1, p0 - s1, F.lit(0.0)))
    farthest = length(lambda p0, p1, s0, s1: F.greatest(s1 - p0, p1 - s0))
    must = F.min("farthest").over(Window.partitionBy("ptx", "pty"))
    bounded = pairs.withColumns({"nearest": nearest, "farthest": farthest}).withColumn("must", must)
    return bounded.where(F.col("nearest") <= F.col("must") * (1 + 1e-9) + 1e-9).select(*PAIR, *kept)


def _leaf_side(sites: DataFrame, widest: float, most: int) -> float:
    """The largest of a row of tile sides with which no tile holds more than ``most`` sites.

    Sites that all but coincide may share a tile with the smallest side.
    """
    sides = [widest / 4 ** n for n in range(20)]
    tiles = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), tile_index(F.col("sx"), s).alias("tx"),
                                         tile_index(F.col("sy"), s).alias("ty")) for s in sides]))
    fullest = sites.select(tiles.alias("t")).groupBy("t").count().groupBy("t.side").agg(F.max("count").alias("n"))
    return max([r["side"] for r in fullest.where(F.col("n") <= most).collect()], default=sides[-1])


def nearest_join(points: DataFrame, sites: DataFrame, site_id: str, site_xy: tuple[str, str] = ("x", "y"),
                 x: str = "x", y: str = "y", most: int = 16) -> DataFrame:
    """``points`` with the ``site_id`` of the nearest site and its ``distance``.

    Sites that are farther than the nearest by no more than ``1e-12 * max(1,
    distance)`` tie with it, and the smallest id is taken.  Rows of ``points``
    are kept as they are, repeats included; without sites there are none.
    ``most`` sites share a tile at most, which only changes the amount of work.
    """
    places = materialized(sites.groupBy(F.col(site_xy[0]).alias("sx"), F.col(site_xy[1]).alias("sy")).agg(
        F.min(site_id).alias("site")))
    area = places.agg(F.max("sx") - F.min("sx"), F.max("sy") - F.min("sy")).first()
    if area[0] is None:
        return points.where(F.lit(False)).select("*", F.lit(None).cast(sites.schema[site_id].dataType).alias(site_id),
                                                 F.lit(None).cast("double").alias("distance"))
    side = _leaf_side(places, max(area) or 0.01, most)
    point_tiles, site_tiles = materialized(_boxes(points, x, y, side)), materialized(_boxes(places, "sx", "sy", side))
    most_levels = max(0, math.ceil(math.log(max(area) / side, FAN))) if max(area) else 0
    taken = site_tiles.agg(*[F.count_distinct(_above("tx", n), _above("ty", n)) for n in range(most_levels + 1)]).first()
    top = next((n for n, tiles in enumerate(taken) if tiles <= FIRST), most_levels)

    first = [F.struct(*[F.lit(r[c]).alias(c) for c in r.__fields__]) for r in _at_level(site_tiles, top, "s").collect()]
    pairs = _promising(_at_level(point_tiles, top, "p").withColumn("s", F.explode(F.array(*first))).select("*", "s.*"))
    for level in reversed(range(top)):
        above = pairs.select(*[F.col(c).alias(c[0] + "u" + c[2]) for c in pairs.columns])
        pairs = _promising(above.join(_at_level(point_tiles, level, "p"), ["pux", "puy"])
                           .join(_at_level(site_tiles, level, "s"), ["sux", "suy"]))
    tiled = places.withColumns({"stx": tile_index(F.col("sx"), side), "sty": tile_index(F.col("sy"), side),
                                **{f"s{a}{end}": F.col(f"s{a}") for a in "xy" for end in "01"}})
    boxes = _at_level(point_tiles, 0, "p").drop("pux", "puy")
    single = _promising(pairs.join(tiled, ["stx", "sty"]).join(boxes, ["ptx", "pty"]), "site", "sx", "sy")
    candidates = materialized(single.groupBy("ptx", "pty").agg(
        F.collect_list(F.struct("site", "sx", "sy")).alias("_sites")))

    met = points.withColumns({"ptx": tile_index(F.col(x), side), "pty": tile_index(F.col(y), side)}).join(
        broadcast_if_small(candidates), ["ptx", "pty"])
    near = F.transform("_sites", lambda s: F.struct(
        distance(F.col(x), F.col(y), s["sx"], s["sy"]).alias("distance"), s["site"].alias("site")))
    least = met.withColumn("_near", near).withColumn("distance", F.array_min("_near")["distance"])
    ties = F.filter("_near", lambda n: n["distance"] <= F.col("distance") + 1e-12 * F.greatest(F.lit(1.0), "distance"))
    return least.select(*points.columns, F.array_min(F.transform(ties, lambda n: n["site"])).alias(site_id), "distance")
