"""Typed inputs that several jobs derive from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.geo_text import load_trip_events, readable_points, readable_rectangles
from tessera.sources.tables import read_table


def trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def pickup_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(trip_id, ts, x, y)`` for trips with a readable pickup time and point."""
    return load_trip_events(trips(spark, tables_dir)).rows


def pickups(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``(trip_id, x, y)`` for trips with a readable pickup point; time not read."""
    return readable_points(trips(spark, tables_dir), "pickup_point", strip_parens=True,
                           strict=strict, keep=("trip_id",))


def sites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(point_id, kind, x, y)`` for points of interest with readable ``x,y`` text."""
    poi = read_table(spark, tables_dir, "poi_points")
    return readable_points(poi, "geom", strip_parens=False, keep=("point_id", "kind"))


def zone_rects(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """``(zone_id, rectangle, min_x, min_y, max_x, max_y)`` for readable zones."""
    return readable_rectangles(read_table(spark, tables_dir, "zones"), "rect", strict=strict,
                               keep=("zone_id",))
