import datetime as dt
import math
import random

import numpy as np
import pytest
from tessera.operators.shared_rides import ride_partners
from tessera.operators.surges import demand_surges
from tessera.plans import hotspots as H
from tessera.plans import spatial as S
from tessera.plans.inputs import pickups
from tests.compare import compare, data_dir, diff


@pytest.mark.parametrize("job,sql", [(H.demand_surges, H.DEMAND_SURGES_SQL), (S.shareable_trips, S.SHAREABLE_TRIPS_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_jobs_equal_sql(spark, job, sql, folder):
    got, want = compare(job(spark, data_dir(folder)), sql, data_dir(folder))
    assert got and diff(got, want) == ""


def _strongest(counts, place):
    """The strongest span among all from one day with events anywhere to another."""
    total = sum(counts.values())
    own = sum(n for (p, _), n in counts.items() if p == place)
    days, spans = sorted({d for _, d in counts}), []
    for i, a in enumerate(days):
        for b in days[i:]:
            n = sum(c for (p, d), c in counts.items() if p == place and a <= d <= b)
            e = own * sum(c for (_, d), c in counts.items() if a <= d <= b) / total
            if n > e:
                spans.append((n * math.log(n / e) + (total - n) * math.log((total - n) / (total - e)), a, b, n))
    most = max(spans, default=(0,))[0]
    return min(((b - a, a, b, n) for s, a, b, n in spans if s >= most * (1 - 1e-7)), default=None)


@pytest.mark.parametrize("at_once", [1 << 20, 7])
def test_surges_equal_a_scan_of_all_spans(spark, monkeypatch, at_once):
    monkeypatch.setattr("tessera.operators.surges.AT_ONCE", at_once)
    rnd = random.Random(5)
    counts = {(p, d): rnd.randint(1, 6) + 20 * (p == 3 and 9 <= d <= 11)
              for p in range(5) for d in rnd.sample(range(0, 40, 2), 12) + [9, 11]}
    counts[(7, 4)] = 2
    start = dt.date(2024, 2, 20)
    rows = [(p, 0, start + dt.timedelta(d), n) for (p, d), n in counts.items()]
    got = demand_surges(spark.createDataFrame(rows, "x int, y int, day date, n long")).collect()
    want = {p: _strongest(counts, p) for p in (*range(5), 7)}
    assert {r.x: ((r.first_day - start).days, (r.last_day - start).days, r.pickups) for r in got} == {
        p: s[1:] for p, s in want.items() if s}


def test_a_single_place_has_no_surge(spark):
    rows = [(1, 1, dt.date(2024, 1, d), d) for d in range(1, 9)]
    assert demand_surges(spark.createDataFrame(rows, "x int, y int, day date, n long")).collect() == []
    assert demand_surges(spark.createDataFrame([], "x int, y int, day date, n long")).collect() == []


def test_partners_equal_all_pairs(spark):
    rnd = random.Random(8)
    place = lambda: (rnd.choice([0.0, -74.0, 1e7]) + rnd.uniform(0, 0.03), rnd.uniform(-0.01, 0.02))
    trips = [(i, rnd.randrange(0, 1_500_000_000), *place(), *place()) for i in range(300)]
    # a busy rank, and trips at and just beyond each limit
    trips += [(400 + i, 5_000_000_000 + i, 0.5, 0.5, 0.25, 0.25) for i in range(40)]
    trips += [(500, 0, 5.0, 5.0, 5.0, 5.0), (501, 600_000_000, 5.0, 5.0, 5.0, 5.0), (502, 600_000_001, 5.0, 5.0, 5.0, 5.0),
              (510, 0, 8.0, 0.0, 8.0, 0.0), (511, 0, 8.0, 0.01, 8.0, 0.01), (512, 0, 8.0, 0.0101, 8.0, 0.0)]
    far = lambda a, b, i: math.sqrt((a[i] - b[i]) ** 2 + (a[i + 1] - b[i + 1]) ** 2) > 0.01
    want = {a[0]: sum(a[0] != b[0] and abs(a[1] - b[1]) <= 600_000_000 and not far(a, b, 2) and not far(a, b, 4)
                      for b in trips) for a in trips}
    assert want[500] == 1 and want[510] == 1 and want[420] == 39
    table = spark.createDataFrame(trips + trips[:50], "trip_id long, at long, x double, y double, to_x double, to_y double")
    assert {r.trip_id: r.partners for r in ride_partners(table).collect()} == want


def _areas(points, reach, one_in):
    """Areas by comparing all points with each other."""
    ids, xy = np.array([p[0] for p in points]), np.array([p[1:] for p in points])
    near = np.hypot(xy[:, None, 0] - xy[:, 0], xy[:, None, 1] - xy[:, 1]) <= reach + 1e-13
    dense = near.sum(axis=1) * one_in >= len(points)
    left, out = set(np.nonzero(dense)[0]), []
    while left:
        area, new = set(), {left.pop()}
        while new:
            area |= new
            new = left & set(np.nonzero(near[list(new)].any(axis=0))[0])
            left -= new
        members = sorted(area)
        around = near[members].any(axis=0) & (~dense | np.isin(np.arange(len(points)), members))
        out.append((ids[members].min(), len(members), around.sum(), *xy[members].min(axis=0), *xy[members].max(axis=0)))
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pickup_areas_equal_all_pairs(spark, folder):
    points = [tuple(r) for r in pickups(spark, data_dir(folder)).select("trip_id", "x", "y").collect()]
    assert sorted(map(tuple, S.pickup_hot_areas(spark, data_dir(folder)).collect())) == _areas(points, 0.002, 500)
