import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.nearest import nearest_join
from tessera.plans import hotspots as H
from tessera.plans import spatial as S
from tests.compare import compare, data_dir, diff


@pytest.mark.parametrize("job,sql", [(S.nearest_poi, S.NEAREST_SITE_SQL), (S.spatial_request_batch, S.REQUEST_COUNTS_SQL),
                                     (H.zone_weekly_hotspots, H.ZONE_WEEKLY_HOTSPOTS_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_equal_all_pairs(spark, job, sql, folder):
    got, want = compare(job(spark, data_dir(folder)), sql, data_dir(folder))
    assert got and diff(got, want) == ""


def _nearest(x, y, sites):
    far = {i: math.sqrt((x - a) * (x - a) + (y - b) * (y - b)) for i, a, b in sites}
    least = min(far.values())
    return min(i for i, d in far.items() if d <= least + 1e-12 * max(1, least)), least


@pytest.mark.parametrize("seed,most", [(1, 16), (2, 1), (3, 3)])
def test_nearest_site_of_clustered_and_far_away_points(spark, seed, most):
    rnd = random.Random(seed)
    sites = [(i, rnd.gauss(5, 0.1) if i % 3 else rnd.uniform(-9, 9), rnd.gauss(5, 0.1)) for i in range(120)]
    sites += [(200 + i, x, y) for i, x, y in sites[:9]]  # the same places under larger ids
    pts = [(i, rnd.gauss(5, 0.3), rnd.gauss(5, 0.3)) for i in range(150)]
    pts += [(900, 0.0, 0.0), (901, -5e6, 3.0), (902, 1e12, 1e12), (903, *sites[4][1:]), (903, *sites[4][1:])]
    found = nearest_join(spark.createDataFrame(pts, "pid int, x double, y double"),
                         spark.createDataFrame(sites, "sid int, x double, y double"), "sid", most=most)
    assert sorted(map(tuple, found.select("pid", "sid", "distance").collect())) == sorted(
        (p, *_nearest(x, y, sites)) for p, x, y in pts)


def test_nearest_of_one_tie_and_none(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "pid int, x double, y double")
    sites = spark.createDataFrame([(7, 1.0, 0.0), (5, -1.0, 0.0), (6, 0.0, 1.0)], "sid int, x double, y double")
    assert nearest_join(points, sites, "sid").first()["sid"] == 5
    assert nearest_join(points, sites.where("sid = 7"), "sid").first()["distance"] == 1.0
    nothing = nearest_join(points, sites.limit(0), "sid")
    assert nothing.count() == 0 and nothing.columns == ["pid", "x", "y", "sid", "distance"]


def test_zone_neighbourhoods_reach_into_the_next_week(spark):
    # made-up pickups: two in one cell in the first week, one next to it in the second, one three weeks later
    events = spark.createDataFrame([("2025-01-06 10:00:00", -73.985, 40.755), ("2025-01-12 23:59:59", -73.985, 40.755),
                                    ("2025-01-13 00:00:00", -73.975, 40.755), ("2025-02-03 00:00:00", -73.985, 40.755)],
                                   "t string, x double, y double").select(F.col("t").cast("timestamp_ntz").alias("ts"), "x", "y")
    zones = spark.createDataFrame([(1, -73.989, 40.751, -73.981, 40.759), (2, -74.4, 40.5, -73.7, 40.9)],
                                  "zone_id long, min_x double, min_y double, max_x double, max_y double")
    rows = {(r["zone_id"], str(r["week"])): r for r in H.weekly_zone_scores(zones, events).collect()}
    assert {k: r["pickups"] for k, r in rows.items()} == {
        (1, "2025-01-06"): 2, (2, "2025-01-06"): 2, (2, "2025-01-13"): 1, (1, "2025-02-03"): 1, (2, "2025-02-03"): 1}
    n, mean = 3 * 3321, 4 / (3 * 3321)
    std = math.sqrt(6 / n - mean * mean)
    near = (3 - mean * 18) / (std * math.sqrt((n * 18 - 18 * 18) / (n - 1)))
    alone = (1 - mean * 9) / (std * math.sqrt((n * 9 - 81) / (n - 1)))
    assert rows[1, "2025-01-06"]["gi"] == pytest.approx(near) and rows[1, "2025-01-06"]["rank"] == 1
    assert rows[1, "2025-02-03"]["gi"] == pytest.approx(alone)
