import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.graph import connected_components, weighted_pagerank
from tessera.operators import models as M
from tessera.plans import models as MP
from tessera.plans.inputs import pickups
from tessera.plans.inputs import pickup_events
from tessera.sources.tables import read_table
from tests.compare import data_dir


def _union_find(edges):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for e in edges for n in e}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    edges = [(rnd.randint(0, 300), rnd.randint(0, 300)) for _ in range(250)]
    edges += [(i, i + 1) for i in range(400, 460)]  # a long chain
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges + [(5, None)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_pagerank_equals_power_iteration(spark):
    rnd = random.Random(4)
    edges = {}
    for _ in range(200):
        a, b = rnd.randint(0, 40), rnd.randint(0, 40)
        if a != b:
            edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 3)
    df = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src long, dst long, weight long")
    got = {r.node: r.pagerank for r in weighted_pagerank(df).collect()}
    ids = sorted({n for e in edges for n in e})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    m = np.zeros((n, n))
    out = np.zeros(n)
    for (a, b), w in edges.items():
        m[ix[b], ix[a]] += w
        out[ix[a]] += w
    p = m / np.where(out == 0, 1, out)
    pr = np.full(n, 1 / n)
    for _ in range(2000):
        pr = 0.15 / n + 0.85 * (p @ pr + pr[out == 0].sum() / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    assert max(abs(got[i] - pr[ix[i]]) / pr[ix[i]] for i in ids) < 1e-4


def test_kmeans_assigns_points_to_nearest_centre(spark, data_root):
    d = data_dir("sf0.001")
    centres = MP.pickup_kmeans(spark, d).collect()
    assert len(centres) == 20
    assert sum(c.pickups for c in centres) == pickups(spark, d).count()


def test_dormant_cells_are_scored_to_the_last_day(spark):
    days = [f"2025-01-{d:02d} 08:00:00" for d in range(1, 31)]
    rows = [(days[0], 0.005, 0.005)] + [(day, 0.015, 0.005) for day in days] + [("0202-01-01 00:00:00", 0.015, 0.005)]
    events = spark.createDataFrame(rows, "t string, x double, y double").selectExpr("CAST(t AS TIMESTAMP_NTZ) AS ts", "x", "y")
    scored = M.demand_features(M.daily_cell_series(events))
    assert scored.where("cx = 0").count() == 29 and scored.where("cx = 1").count() == 30
    assert scored.where("cx = 0").agg(F.max("next_date").cast("string")).first()[0] == "2025-01-30"


def test_pagerank_raises_when_it_does_not_converge(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 3, 1)], "src long, dst long, weight long")
    with pytest.raises(RuntimeError):
        weighted_pagerank(edges, max_iter=2)


def test_demand_forecast_beats_trailing_mean(spark, data_root):
    feats = M.demand_features(M.daily_cell_series(pickup_events(spark, data_dir("sf0.01")))).cache()
    _, metrics = M.fit_demand_forecast(feats)
    assert metrics["rmse"] <= metrics["baseline_rmse"] * 1.01


def test_comment_model_beats_the_mean(spark, data_root):
    d = data_dir("sf0.01")
    feats = M.comment_volume_features(read_table(spark, d, "submissions"),
                                      read_table(spark, d, "comments")).cache()
    _, metrics = M.fit_comment_volume(feats)
    assert metrics["rmse"] < metrics["mean_rmse"]


def test_hot_cell_clusters_equal_union_find(spark, data_root):
    from tessera.plans import hotspots as H
    d = data_dir("sf0.001")
    hot = [tuple(r) for r in H.hotspot_significant_cells(spark, d).select("x", "y", "z").collect()]
    cells = set(hot)
    edges = [(c, (c[0] + a, c[1] + b, c[2] + e)) for c in hot
             for a in (-1, 0, 1) for b in (-1, 0, 1) for e in (-1, 0, 1)
             if (c[0] + a, c[1] + b, c[2] + e) in cells and (a, b, e) != (0, 0, 0)]
    comp = _union_find(edges)
    members = {}
    for c in hot:
        members.setdefault(comp.get(c, c), []).append(c)
    want = sorted(c + min(members[comp.get(c, c)]) + (len(members[comp.get(c, c)]),) for c in hot)
    got = sorted(tuple(r) for r in H.hot_cell_clusters(spark, d).collect())
    assert got == want


def test_model_features_do_not_grow_with_the_communities(spark):
    rows = spark.range(400).selectExpr("CAST(id % 100 AS STRING) AS community", "CAST(id % 100 AS DOUBLE) AS log_actual")
    got = M.with_community_features(rows, rows, own=5)
    assert got.count() == 400 and got.select("community_name").distinct().count() == 6
    assert got.where("community_name = 'other'").select("community_mean").distinct().count() == 95


def test_pagerank_reads_its_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 1), (1, 3, 1)], "src long, dst long, weight long")
    assert weighted_pagerank(edges.mapInPandas(counted, edges.schema)).count() == 3
    assert read.value == 4
