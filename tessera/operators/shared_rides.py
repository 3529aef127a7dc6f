"""Trips that could have shared a cab: near in time, at the start and at the end.

The three conditions become one equi-join on a box in five dimensions (time, both
coordinates of the start and of the end).  Boxes are four times as wide as the
reach, so a trip is copied into few of them, and a pair meets in exactly one: that
of the trip that asks.  Every trip also meets itself, which keeps trips without
partners in the result and needs no second join.  Matches are counted where they
are found; busy boxes are split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.spatial import distance, tile_index

# Boxes are this many times as wide as the reach.
WIDTH = 4
# Copies reach this much farther, so that rounding can't part a pair at the very limit.
SLACK = 1.001


def ride_partners(trips: DataFrame, seconds: float = 600, reach: float = 0.01) -> DataFrame:
    """``(trip_id, partners)``: the number of other trips that match each trip.

    ``trips`` has ``trip_id``, the pickup time ``at`` in microseconds, and the
    places ``x, y`` and ``to_x, to_y``.  Trips match when their times differ by
    at most ``seconds`` and both ends lie at most ``reach`` apart.  Rows with one
    ``trip_id`` are one trip.
    """
    reaches = {"at": seconds * 1e6, "x": reach, "y": reach, "to_x": reach, "to_y": reach}
    once = trips.groupBy("trip_id").agg(F.min(F.struct(*reaches)).alias("t")).select("trip_id", "t.*")
    box = [f"_{c}" for c in reaches]
    asking = once.withColumns({f"_{c}": tile_index(F.col(c), WIDTH * r) for c, r in reaches.items()})
    near = once.select(*[F.col(c).alias(f"other_{c}") for c in reaches])
    for c, r in reaches.items():
        edge = lambda sign: tile_index(F.col(f"other_{c}") + sign * r * SLACK, WIDTH * r)
        near = near.withColumn(f"_{c}", F.explode(F.sequence(edge(-1), edge(1))))
    apart = lambda x, y: distance(F.col(x), F.col(y), F.col(f"other_{x}"), F.col(f"other_{y}"))
    matches = ((F.abs(F.col("at") - F.col("other_at")) <= int(seconds * 1e6))
               & (apart("x", "y") <= reach) & (apart("to_x", "to_y") <= reach))
    return asking.join(near, box).where(matches).groupBy("trip_id").agg((F.count("*") - 1).alias("partners"))
