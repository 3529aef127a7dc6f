"""Spatial filters, joins and per-zone counts over trip pickups, zones and
points of interest.

Pickups are the ``pickup_point`` text of trip records with every parenthesis
removed; zones are ``x1,y1,x2,y2`` text with corners in any order; points of
interest are ``x,y`` text where a parenthesis makes the row unreadable.
Unreadable rows take no part.  Repeated rows are kept everywhere: a repeated
trip gives repeated pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geometry import parse_rect_literal
from tessera.functions.text import emit_where
from tessera.operators.dense_areas import dense_areas
from tessera.operators.nearest import nearest_join
from tessera.operators.reports import wall_clock_micros
from tessera.operators.requests import match_counts
from tessera.operators.shared_rides import ride_partners
from tessera.operators.spatial import (distance, distance_filter, distance_join, range_filter,
                                      range_join)
from tessera.plans import sqltext as Q
from tessera.plans.inputs import pickup_events, pickups, sites, trips, zone_rects
from tessera.session import fresh_dir
from tessera.sources.geo_text import load_points as _load_points
from tessera.sources.geo_text import load_rectangles as _load_rectangles
from tessera.sources.geo_text import load_trip_events as _load_trip_events
from tessera.sources.delimited import load_rect_file, read_delimited
from tessera.sources.geo_text import readable_points, readable_rectangles, with_event
from tessera.sources.tables import read_table

QUERY_RECTANGLE = "-73.90,40.80,-74.00,40.70"
QUERY_CENTRE = (-73.9790, 40.7530)
QUERY_RADIUS = 0.0125
PICKUP_POI_RADIUS = 0.001
POI_PAIR_RADIUS = 0.0005
# Trips whose zone pairs one task counts.
TRIPS_PER_TASK = 20_000


def _store(spark: SparkSession, name: str, good: DataFrame, bad: DataFrame) -> DataFrame:
    out = fresh_dir(spark, name)
    good.write.parquet(f"{out}/rows")
    bad.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def load_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed points of interest; unreadable ``geom`` rows go to a quarantine."""
    loaded = _load_points(read_table(spark, tables_dir, "poi_points"))
    return _store(spark, "load_points", loaded.rows, loaded.quarantine).select(
        "point_id", "x", "y", "name", "kind")


def load_rectangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed zone rectangles; unreadable ``rect`` rows go to a quarantine."""
    loaded = _load_rectangles(read_table(spark, tables_dir, "zones"))
    return _store(spark, "load_rectangles", loaded.rows, loaded.quarantine).select(
        "zone_id", "rectangle", "min_x", "min_y", "max_x", "max_y", "name", "kind")


def load_trip_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pickup events; unreadable rows go to a quarantine with a reason."""
    loaded = _load_trip_events(trips(spark, tables_dir))
    return _store(spark, "load_trip_events", loaded.rows, loaded.quarantine).select(
        "trip_id", "ts", "x", "y")


def range_query(spark: SparkSession, tables_dir: str, rect: str = QUERY_RECTANGLE) -> DataFrame:
    """Pickups inside or on one rectangle."""
    return range_filter(pickups(spark, tables_dir), *parse_rect_literal(rect))


def distance_query(spark: SparkSession, tables_dir: str, centre: tuple[float, float] = QUERY_CENTRE,
                   d: float = QUERY_RADIUS) -> DataFrame:
    """Pickups within distance ``d`` of one centre, with the distance."""
    return distance_filter(pickups(spark, tables_dir), centre[0], centre[1], d)


def _zone_pickup_pairs(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return range_join(zone_rects(spark, tables_dir, strict), pickups(spark, tables_dir, strict))


def range_join_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (zone row, pickup row) pair with the pickup inside or on the zone."""
    return _zone_pickup_pairs(spark, tables_dir).select("zone_id", "rectangle", "trip_id", "x", "y")


def _pickup_site_pairs(spark: SparkSession, tables_dir: str, d: float) -> DataFrame:
    s = sites(spark, tables_dir).select("point_id", "kind", F.col("x").alias("bx"),
                                        F.col("y").alias("by"))
    return distance_join(pickups(spark, tables_dir), s, d)


def distance_join_pairs(spark: SparkSession, tables_dir: str, d: float = PICKUP_POI_RADIUS) -> DataFrame:
    """Every (pickup row, point of interest) pair within distance ``d``."""
    return _pickup_site_pairs(spark, tables_dir, d).select("trip_id", "point_id", "distance")


def poi_proximity_pairs(spark: SparkSession, tables_dir: str, d: float = POI_PAIR_RADIUS) -> DataFrame:
    """Ordered pairs of points of interest within ``d``, self-pairs included."""
    s = sites(spark, tables_dir)
    a = s.select(F.col("point_id").alias("point_id_a"), "x", "y")
    b = s.select(F.col("point_id").alias("point_id_b"), F.col("x").alias("bx"), F.col("y").alias("by"))
    return distance_join(a, b, d).select("point_id_a", "point_id_b", "distance")


def _filter_counts(p: DataFrame, rect: str, centre: tuple[float, float], radius: float) -> DataFrame:
    """The range and distance query counts from one pass over the points."""
    min_x, min_y, max_x, max_y = parse_rect_literal(rect)
    cx, cy = centre
    in_rect = F.col("x").between(min_x, max_x) & F.col("y").between(min_y, max_y)
    near = distance(F.col("x"), F.col("y"), F.lit(cx), F.lit(cy)) <= F.lit(radius)
    both = p.agg(F.count_if(in_rect).alias("range_query"), F.count_if(near).alias("distance_query"))
    return both.select(F.explode(F.array(
        F.struct(F.lit("range_query").alias("query"), F.col("range_query").alias("count")),
        F.struct(F.lit("distance_query").alias("query"), F.col("distance_query").alias("count"))
    )).alias("q")).select("q.query", "q.count")


def _counted(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("query"), "count")


def spatial_query_counts(spark: SparkSession, tables_dir: str, rect: str = QUERY_RECTANGLE,
                         centre: tuple[float, float] = QUERY_CENTRE, radius: float = QUERY_RADIUS,
                         pair_distance: float = PICKUP_POI_RADIUS) -> DataFrame:
    """One match count per query kind for the batch of four spatial queries.

    ``rect`` is the range query's, ``centre`` and ``radius`` are the distance
    query's, and ``pair_distance`` is the distance join's.
    The two filters are counted in one pass over the pickups; each join is
    counted by a partial-then-final count; the rows are stacked with
    ``unionByName``.
    """
    return (_filter_counts(pickups(spark, tables_dir), rect, centre, radius)
            .unionByName(_counted("range_join_query", _zone_pickup_pairs(spark, tables_dir)))
            .unionByName(_counted("distance_join_query",
                                  _pickup_site_pairs(spark, tables_dir, pair_distance))))


def spatial_query_counts_from_files(spark: SparkSession, pickup_path: str, zone_path: str,
                                    site_path: str, rect: str = QUERY_RECTANGLE,
                                    centre: tuple[float, float] = QUERY_CENTRE, radius: float = QUERY_RADIUS,
                                    pair_distance: float = PICKUP_POI_RADIUS) -> DataFrame:
    """The batch of four spatial queries over tab-delimited text files with the
    geometry in the first field: pickups ``(x,y)``, zones and sites."""
    raw = read_delimited(spark, pickup_path)
    p = readable_points(raw, "_c0", strip_parens=True, keep=())
    z = load_rect_file(spark, zone_path).rows
    s = readable_points(read_delimited(spark, site_path), "_c0", strip_parens=False, keep=()).select(
        F.col("x").alias("bx"), F.col("y").alias("by"))
    return (_filter_counts(p, rect, centre, radius)
            .unionByName(_counted("range_join_query", range_join(z, p)))
            .unionByName(_counted("distance_join_query", distance_join(p, s, pair_distance))))


def zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone text, strict parsing, ordered by the text's bytes.

    Only exact two-field points and four-field rectangles match.  A text
    listed under two zone ids counts twice; zones without matches are absent.
    """
    return _counts_by_rectangle(_zone_pickup_pairs(spark, tables_dir, strict=True))


def zone_counts_from_files(spark: SparkSession, trip_path: str, zone_path: str, point_field: int = 5) -> DataFrame:
    """``zone_counts`` of text files: ``;``-delimited trips with the pickup in
    ``point_field``, and tab-delimited zones with the rectangle in the first field."""
    trip_points = readable_points(read_delimited(spark, trip_path, sep=";"), f"_c{point_field}", strict=True, keep=())
    zones = readable_rectangles(read_delimited(spark, zone_path), "_c0", strict=True)
    return _counts_by_rectangle(range_join(zones, trip_points))


def _counts_by_rectangle(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("rectangle").agg(F.count(F.lit(1)).alias("count")).orderBy("rectangle")


def poi_pickup_counts(spark: SparkSession, tables_dir: str, d: float = PICKUP_POI_RADIUS) -> DataFrame:
    """Per readable point of interest, the pickups within ``d``; zero included."""
    counts = _pickup_site_pairs(spark, tables_dir, d).groupBy("point_id").agg(
        F.count(F.lit(1)).alias("pickups"))
    return sites(spark, tables_dir).join(counts, "point_id", "left").select(
        "point_id", "kind", F.coalesce(F.col("pickups"), F.lit(0)).cast("bigint").alias("pickups"))


def zone_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups per zone and calendar day, from events with a readable time."""
    pairs = range_join(zone_rects(spark, tables_dir), pickup_events(spark, tables_dir))
    return pairs.groupBy("zone_id", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("pickups"))


def zone_od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between (pickup zone, drop-off zone) pairs, of trips with both points readable.

    Both points of a trip meet the zones in one row, so that only counts are
    shuffled after that.  Trips are laid out by pickup place first: a task then
    counts pairs of few pickup zones, and never more than a fixed number of trips.
    """
    ends = readable_points(trips(spark, tables_dir), "dropoff_point", keep=("pickup_point",))
    rides = readable_points(ends.withColumnsRenamed({"x": "to_x", "y": "to_y"}), "pickup_point", keep=("to_x", "to_y"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), trips(spark, tables_dir).count() // TRIPS_PER_TASK)
    rides = rides.repartitionByRange(tasks, "x", "y", "to_x", "to_y")
    bounds = ["min_x", "min_y", "max_x", "max_y"]
    zones = zone_rects(spark, tables_dir)
    found = range_join(zones.select(F.col("zone_id").alias("pickup_zone_id"), *bounds), rides).drop(*bounds)
    found = range_join(zones.select(F.col("zone_id").alias("dropoff_zone_id"), *bounds), found, x="to_x", y="to_y")
    return found.groupBy("pickup_zone_id", "dropoff_zone_id").agg(F.count("*").alias("trips"))


def pickup_hot_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crowded pickup areas of any shape and size, found from the points themselves."""
    return dense_areas(pickups(spark, tables_dir), "trip_id").withColumnsRenamed(
        {"dense_points": "dense_pickups", "points": "pickups"})


def shareable_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every trip, how many others start and end near it at about the same time."""
    ends = readable_points(trips(spark, tables_dir), "dropoff_point", keep=("trip_id", "pickup_at", "pickup_point"))
    parsed = with_event(ends.withColumnsRenamed({"x": "to_x", "y": "to_y"}))
    rides = emit_where(parsed, F.col("ts").isNotNull() & F.col("x").isNotNull(),
                       {c: F.col(c) for c in ("ts", "x", "y")}, ("trip_id", "to_x", "to_y"))
    return ride_partners(rides.withColumn("at", wall_clock_micros("ts")))


def zone_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable zone, trip rows picked up and dropped off inside it.

    ``net_inflow`` = drop-offs - pickups: zones with a large inflow collect
    idle cabs, zones with an outflow run short of them.  Each point is
    counted on its own, so a trip with only one readable point still counts
    on that side.  Both points go through one parse and one range join.
    """
    roles = trips(spark, tables_dir).select("trip_id", F.explode(F.array(
        F.struct(F.lit("p").alias("role"), F.col("pickup_point").alias("point")),
        F.struct(F.lit("d").alias("role"), F.col("dropoff_point").alias("point")))).alias("r")
    ).select("trip_id", "r.role", "r.point")
    points = readable_points(roles, "point", keep=("trip_id", "role"))
    zones = zone_rects(spark, tables_dir)
    counts = range_join(zones.select("zone_id", "min_x", "min_y", "max_x", "max_y"), points).groupBy(
        "zone_id").agg(F.count_if(F.col("role") == "p").alias("pickups"),
                       F.count_if(F.col("role") == "d").alias("dropoffs"))
    return zones.join(counts, "zone_id", "left").select(
        "zone_id", "rectangle",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"),
        F.coalesce("dropoffs", F.lit(0)).cast("bigint").alias("dropoffs"),
    ).withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))


def nearest_poi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest point of interest of every pickup, without a distance limit."""
    found = nearest_join(pickups(spark, tables_dir), sites(spark, tables_dir), "point_id")
    return found.select("trip_id", "point_id", "distance")


def zone_requests(zones: DataFrame) -> DataFrame:
    """Two requests per zone: its rectangle, and the circle around its centre that
    reaches as far as half its longer side."""
    longer = F.greatest(F.col("max_x") - F.col("min_x"), F.col("max_y") - F.col("min_y"))
    none = F.lit(None).cast("double")
    sides = ["min_x", "min_y", "max_x", "max_y"]
    rectangle = F.struct(F.lit("range_query").alias("query"), *[F.col(c).alias(c) for c in sides],
                         *[none.alias(c) for c in ("cx", "cy", "radius")])
    circle = F.struct(F.lit("distance_query").alias("query"), *[none.alias(c) for c in sides],
                      ((F.col("min_x") + F.col("max_x")) / 2).alias("cx"),
                      ((F.col("min_y") + F.col("max_y")) / 2).alias("cy"), (longer / 2).alias("radius"))
    return zones.select("zone_id", F.explode(F.array(rectangle, circle)).alias("r")).select("zone_id", "r.*")


def spatial_request_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups inside each zone, and within reach of each zone's centre."""
    return match_counts(zone_requests(zone_rects(spark, tables_dir)), pickups(spark, tables_dir), ["zone_id", "query"])


_PICKUPS = Q.points("trip_records", "trip_id", "pickup_point")
_PICKUPS_STRICT = Q.points("trip_records", "trip_id", "pickup_point", strict=True)
_SITES = Q.points("poi_points", "point_id, kind", "geom", strip_parens=False)
_ZONES = Q.rects("zones", "zone_id")
_ZONES_STRICT = Q.rects("zones", "zone_id", strict=True)

POINTS_OF_INTEREST_SQL = f"""SELECT p.point_id, p.x, p.y, z.name, z.kind FROM
({Q.points('poi_points', 'point_id', 'geom', strip_parens=False)}) p
JOIN poi_points z ON z.point_id = p.point_id"""

ZONE_RECTANGLES_SQL = f"""SELECT r.zone_id, r.rectangle, r.min_x, r.min_y, r.max_x, r.max_y, z.name, z.kind
FROM ({_ZONES}) r JOIN zones z ON z.zone_id = r.zone_id"""

PICKUP_EVENTS_SQL = Q.events()

PICKUPS_IN_RECTANGLE_SQL = f"""SELECT trip_id, x, y FROM ({_PICKUPS})
WHERE x BETWEEN -74.00e0 AND -73.90e0 AND y BETWEEN 40.70e0 AND 40.80e0"""

PICKUPS_NEAR_CENTRE_SQL = f"""SELECT * FROM (SELECT trip_id, x, y,
  sqrt((x - -73.9790e0) * (x - -73.9790e0) + (y - 40.7530e0) * (y - 40.7530e0)) AS distance
  FROM ({_PICKUPS})) WHERE distance <= 0.0125e0"""

ZONE_PICKUP_PAIRS_SQL = f"""SELECT z.zone_id, z.rectangle, p.trip_id, p.x, p.y FROM ({_ZONES}) z
JOIN ({_PICKUPS}) p ON p.x BETWEEN z.min_x AND z.max_x AND p.y BETWEEN z.min_y AND z.max_y"""

PICKUP_SITE_PAIRS_SQL = f"""SELECT * FROM (SELECT p.trip_id, s.point_id,
  sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS distance
  FROM ({_PICKUPS}) p, ({_SITES}) s) WHERE distance <= 0.001e0"""

SITE_PAIRS_SQL = f"""SELECT * FROM (SELECT a.point_id AS point_id_a, b.point_id AS point_id_b,
  sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) AS distance
  FROM ({_SITES}) a, ({_SITES}) b) WHERE distance <= 0.0005e0"""

SPATIAL_QUERY_COUNTS_SQL = f"""SELECT 'range_query' AS query, CAST(count(*) AS BIGINT) AS count
  FROM ({PICKUPS_IN_RECTANGLE_SQL})
UNION ALL SELECT 'range_join_query', CAST(count(*) AS BIGINT) FROM ({ZONE_PICKUP_PAIRS_SQL})
UNION ALL SELECT 'distance_query', CAST(count(*) AS BIGINT) FROM ({PICKUPS_NEAR_CENTRE_SQL})
UNION ALL SELECT 'distance_join_query', CAST(count(*) AS BIGINT) FROM ({PICKUP_SITE_PAIRS_SQL})"""

ZONE_TEXT_COUNTS_SQL = f"""SELECT z.rectangle, CAST(count(*) AS BIGINT) AS count FROM ({_ZONES_STRICT}) z
JOIN ({_PICKUPS_STRICT}) p ON p.x BETWEEN z.min_x AND z.max_x AND p.y BETWEEN z.min_y AND z.max_y
GROUP BY z.rectangle"""

SITE_PICKUP_COUNTS_SQL = f"""SELECT s.point_id, s.kind, CAST(count(p.trip_id) AS BIGINT) AS pickups
FROM ({_SITES}) s LEFT JOIN ({_PICKUPS}) p
ON sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) <= 0.001e0
GROUP BY s.point_id, s.kind"""

ZONE_DAILY_COUNTS_SQL = f"""SELECT z.zone_id, CAST(e.ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS pickups
FROM ({_ZONES}) z JOIN ({Q.events()}) e
ON e.x BETWEEN z.min_x AND z.max_x AND e.y BETWEEN z.min_y AND z.max_y GROUP BY ALL"""

ZONE_OD_MATRIX_SQL = f"""WITH t AS (SELECT row_number() OVER () AS rid, * FROM trip_records),
p AS ({Q.points('t', 'rid', 'pickup_point')}),
d AS ({Q.points('t', 'rid', 'dropoff_point')}),
z AS ({_ZONES})
SELECT pz.zone_id AS pickup_zone_id, dz.zone_id AS dropoff_zone_id, CAST(count(*) AS BIGINT) AS trips
FROM p JOIN d ON p.rid = d.rid
JOIN z pz ON p.x BETWEEN pz.min_x AND pz.max_x AND p.y BETWEEN pz.min_y AND pz.max_y
JOIN z dz ON d.x BETWEEN dz.min_x AND dz.max_x AND d.y BETWEEN dz.min_y AND dz.max_y
GROUP BY ALL"""

SHAREABLE_TRIPS_SQL = f"""WITH p AS ({Q.events()}),
d AS ({Q.points('trip_records', 'trip_id', 'dropoff_point')}),
t AS (SELECT DISTINCT trip_id, epoch_us(ts) AS at, p.x, p.y, d.x AS to_x, d.y AS to_y FROM p JOIN d USING (trip_id))
SELECT a.trip_id, count(b.trip_id) AS partners FROM t a LEFT JOIN t b ON a.trip_id <> b.trip_id
  AND b.at BETWEEN a.at - 600000000 AND a.at + 600000000
  AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= 0.01
  AND sqrt((a.to_x - b.to_x) * (a.to_x - b.to_x) + (a.to_y - b.to_y) * (a.to_y - b.to_y)) <= 0.01
GROUP BY a.trip_id"""

ZONE_FLOW_BALANCE_SQL = f"""WITH p AS ({_PICKUPS}),
d AS ({Q.points('trip_records', 'trip_id', 'dropoff_point')}),
z AS ({_ZONES}),
pc AS (SELECT z.zone_id, count(*) AS n FROM z JOIN p ON p.x BETWEEN z.min_x AND z.max_x
  AND p.y BETWEEN z.min_y AND z.max_y GROUP BY z.zone_id),
dc AS (SELECT z.zone_id, count(*) AS n FROM z JOIN d ON d.x BETWEEN z.min_x AND z.max_x
  AND d.y BETWEEN z.min_y AND z.max_y GROUP BY z.zone_id)
SELECT z.zone_id, z.rectangle, CAST(coalesce(pc.n, 0) AS BIGINT) AS pickups,
  CAST(coalesce(dc.n, 0) AS BIGINT) AS dropoffs,
  CAST(coalesce(dc.n, 0) - coalesce(pc.n, 0) AS BIGINT) AS net_inflow
FROM z LEFT JOIN pc ON pc.zone_id = z.zone_id LEFT JOIN dc ON dc.zone_id = z.zone_id"""

NEAREST_SITE_SQL = f"""WITH p AS (SELECT row_number() OVER () AS rid, * FROM ({_PICKUPS})),
d AS (SELECT p.rid, p.trip_id, s.point_id,
  sqrt((p.x - s.x) * (p.x - s.x) + (p.y - s.y) * (p.y - s.y)) AS distance FROM p, ({_SITES}) s),
m AS (SELECT *, min(distance) OVER (PARTITION BY rid) AS least FROM d)
SELECT trip_id, min(point_id) AS point_id, least AS distance FROM m
WHERE distance <= least + 1e-12 * greatest(1, least) GROUP BY rid, trip_id, least"""

REQUEST_COUNTS_SQL = f"""WITH p AS ({_PICKUPS}), z AS (SELECT *, (min_x + max_x) / 2 AS cx, (min_y + max_y) / 2 AS cy,
  greatest(max_x - min_x, max_y - min_y) / 2 AS radius FROM ({_ZONES}))
SELECT zone_id, 'range_query' AS query, CAST(count(p.x) AS BIGINT) AS count FROM z LEFT JOIN p
  ON p.x BETWEEN z.min_x AND z.max_x AND p.y BETWEEN z.min_y AND z.max_y GROUP BY zone_id
UNION ALL SELECT zone_id, 'distance_query', CAST(count(p.x) AS BIGINT) FROM z LEFT JOIN p
  ON sqrt((p.x - cx) * (p.x - cx) + (p.y - cy) * (p.y - cy)) <= radius + 1e-13 GROUP BY zone_id"""
