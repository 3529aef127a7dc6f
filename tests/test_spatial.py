import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.spatial import (distance_filter, distance_join, range_filter, range_join)
from tessera.plans import spatial as S
from tests.compare import compare, data_dir, diff

POINTS = [(0, 0.0, 0.0), (1, 1.0, 1.0), (2, 2.0, 2.0), (3, 2.0, 2.0), (4, 3.0, 4.0), (5, -1.0, 0.5)]
RECTS = [(0, "0,0,2,2"), (1, "3,4,1,1"), (2, "10,10,11,11"), (3, "2,2,2,2")]


@pytest.fixture()
def pts(spark):
    return spark.createDataFrame(POINTS, "pid int, x double, y double")


@pytest.fixture()
def rects(spark):
    from tessera.sources.geo_text import readable_rectangles
    df = spark.createDataFrame(RECTS, "rid int, rect string")
    return readable_rectangles(df, "rect", keep=("rid",))


def test_range_filter_closed_boundary_and_duplicates(pts):
    assert range_filter(pts, 0, 0, 2, 2).count() == 4


def test_range_join_hand_case(pts, rects):
    got = range_join(rects, pts).groupBy("rid").count().collect()
    assert {r.rid: r["count"] for r in got} == {0: 4, 1: 4, 3: 2}


@pytest.mark.parametrize("d,n", [(5.0, 6), (4.999, 5), (0.0, 1), (-1.0, 0), (float("nan"), 0)])
def test_distance_filter_radius(pts, d, n):
    assert distance_filter(pts, 0.0, 0.0, d).count() == n


@pytest.mark.parametrize("d,n", [(0.0, 8), (1.5, 16)])
def test_distance_self_join_keeps_self_pairs_and_both_orders(pts, d, n):
    b = pts.select(F.col("pid").alias("bid"), F.col("x").alias("bx"), F.col("y").alias("by"))
    assert distance_join(pts, b, d).count() == n


def test_distance_join_across_a_tile_edge(spark):
    a = spark.createDataFrame([(1, -1e-20, 0.0)], "id int, x double, y double")
    b = spark.createDataFrame([(2, 1.0, 0.0)], "bid int, bx double, by double")
    assert distance_join(a, b, 1.0).count() == 1


def _random(spark, seed, n_pts=400, n_rects=60):
    rnd = random.Random(seed)
    pts = [(i, round(rnd.uniform(-5, 5), 2), round(rnd.uniform(-5, 5), 2)) for i in range(n_pts)]
    pts += pts[:20]
    rects = []
    for i in range(n_rects):
        x, y = rnd.uniform(-6, 6), rnd.uniform(-6, 6)
        w = rnd.choice([0.0, 0.01, 0.3, 1.0, 4.0, 50.0, 1e6])
        h = rnd.choice([0.0, 0.2, 2.0, w])
        rects.append((i, x, y, x + w, y + h))
    p = spark.createDataFrame(pts, "pid int, x double, y double")
    r = spark.createDataFrame(rects, "rid int, min_x double, min_y double, max_x double, max_y double")
    return p, r, pts, rects


@pytest.mark.parametrize("seed,tile", [(1, None), (2, 0.05), (3, 7.0), (4, 1e-3)])
def test_tiled_range_join_equals_all_pairs(spark, seed, tile):
    p, r, pts, rects = _random(spark, seed)
    want = sorted((ri, pi) for (ri, a, b, c, d) in rects for (pi, x, y) in pts
                  if a <= x <= c and b <= y <= d)
    got = sorted((row.rid, row.pid) for row in range_join(r, p, tile=tile).select("rid", "pid").collect())
    assert got == want


@pytest.mark.parametrize("seed,d", [(5, 0.3), (6, 1.7), (7, 0.0)])
def test_tiled_distance_join_equals_all_pairs(spark, seed, d):
    p, _, pts, _ = _random(spark, seed)
    b = p.select(F.col("pid").alias("bid"), F.col("x").alias("bx"), F.col("y").alias("by"))
    want = sorted((i, j) for (i, x, y) in pts for (j, u, v) in pts
                  if math.sqrt((x - u) ** 2 + (y - v) ** 2) <= d)
    got = sorted((r.pid, r.bid) for r in distance_join(p, b, d).collect())
    assert got == want


def test_shuffled_range_join_equals_broadcast(spark):
    p, r, _, _ = _random(spark, 8)
    a = sorted(range_join(r, p).select("rid", "pid").collect())
    b = sorted(range_join(r, p, broadcast_max_bytes=-1).select("rid", "pid").collect())
    assert a == b


def test_joins_plan_without_pair_enumeration(spark, data_root):
    d = data_dir("sf0.001")
    for job in (S.range_join_pairs, S.distance_join_pairs, S.zone_counts, S.poi_proximity_pairs):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan, job.__name__
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_zone_counts_hand_case(spark):
    from tessera.operators.spatial import range_join as rj
    from tessera.sources.geo_text import readable_points, readable_rectangles
    zones = spark.createDataFrame([(0, "0,0,2,2"), (9, "0,0,2,2"), (1, "3,4,1,1"), (2, "10,10,11,11"),
                                   (3, "2,2,2,2"), (4, "0,0,2,2,9"), (5, "")], "zone_id int, rect string")
    trips = spark.createDataFrame([(i, f"({x},{y})") for i, x, y in POINTS] + [(7, "(1,1,5)")],
                                  "trip_id int, pickup_point string")
    z = readable_rectangles(zones, "rect", strict=True, keep=("zone_id",))
    p = readable_points(trips, "pickup_point", strict=True, keep=("trip_id",))
    got = {r.rectangle: r["count"] for r in rj(z, p).groupBy("rectangle").count().collect()}
    assert got == {"0,0,2,2": 8, "2,2,2,2": 2, "3,4,1,1": 4}


def test_range_query_filter_reaches_typed_scan(spark, tmp_path):
    typed = tmp_path / "points"
    spark.createDataFrame(POINTS, "pid int, x double, y double").write.parquet(str(typed))
    plan = range_filter(spark.read.parquet(str(typed)), 0, 0, 2, 2)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(x), IsNotNull(y), GreaterThanOrEqual(x,0.0)" in plan


SQL_BACKED_JOBS = [
    (S.load_points, S.POINTS_OF_INTEREST_SQL), (S.load_rectangles, S.ZONE_RECTANGLES_SQL),
    (S.load_trip_events, S.PICKUP_EVENTS_SQL), (S.range_query, S.PICKUPS_IN_RECTANGLE_SQL),
    (S.distance_query, S.PICKUPS_NEAR_CENTRE_SQL), (S.range_join_pairs, S.ZONE_PICKUP_PAIRS_SQL),
    (S.distance_join_pairs, S.PICKUP_SITE_PAIRS_SQL), (S.poi_proximity_pairs, S.SITE_PAIRS_SQL),
    (S.spatial_query_counts, S.SPATIAL_QUERY_COUNTS_SQL), (S.zone_counts, S.ZONE_TEXT_COUNTS_SQL),
    (S.poi_pickup_counts, S.SITE_PICKUP_COUNTS_SQL), (S.zone_daily_counts, S.ZONE_DAILY_COUNTS_SQL),
    (S.zone_od_matrix, S.ZONE_OD_MATRIX_SQL), (S.zone_flow_balance, S.ZONE_FLOW_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_BACKED_JOBS, ids=[j.__name__ for j, _ in SQL_BACKED_JOBS])
@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_spatial_jobs_match_duckdb_sql(spark, data_root, job, sql, sf):
    d = data_dir(sf)
    got, want = compare(job(spark, d), sql, d)
    assert diff(got, want) == ""


def test_zone_counts_are_ordered_by_text_bytes(spark, data_root):
    rows = [r.rectangle for r in S.zone_counts(spark, data_dir("odd")).collect()]
    assert rows == sorted(rows, key=lambda s: s.encode())


def test_distance_filter_box_reaches_typed_scan(spark, tmp_path):
    typed = tmp_path / "points"
    spark.createDataFrame(POINTS, "pid int, x double, y double").write.parquet(str(typed))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = distance_filter(spark.read.parquet(str(typed)), 0.0, 0.0, 1.0)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    for bound in ("GreaterThanOrEqual(x,-1.000000001)", "LessThanOrEqual(x,1.000000001)",
                  "GreaterThanOrEqual(y,-1.000000001)", "LessThanOrEqual(y,1.000000001)"):
        assert bound in plan


def test_many_small_zones_are_still_broadcast(spark):
    rects = spark.range(60_000).selectExpr(
        "id AS rid", "CAST(id % 300 AS DOUBLE) AS min_x", "CAST(id DIV 300 AS DOUBLE) AS min_y").selectExpr(
        "*", "min_x + 0.5 AS max_x", "min_y + 0.5 AS max_y")
    points = spark.range(2_000).selectExpr("id AS pid", "(id * 37 % 3000) / 10.0D AS x", "(id * 91 % 2000) / 10.0D AS y")
    joined = range_join(rects, points)
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    inside = "x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y"
    want = points.crossJoin(rects).where(inside).select("rid", "pid")
    assert sorted(joined.select("rid", "pid").collect()) == sorted(want.collect())


def test_zone_pairs_are_counted_without_shuffling_trip_texts(spark, data_root):
    from tessera.plans import spatial
    plan = spatial.zone_od_matrix(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(pickup_zone_id" in plan and "hashpartitioning(trip_id" not in plan
