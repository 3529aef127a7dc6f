import datetime as dt
import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions.stats import normal_upper_tail
from tessera.operators import grid as G
from tessera.plans import hotspots as H
from tests.compare import compare, data_dir, diff

SMALL = G.Grid(step=1.0, min_lon=0.0, max_lon=3.0, min_lat=0.0, max_lat=3.0)


def _counts(spark, cells):
    return spark.createDataFrame(cells, "x int, y int, z int, cnt long")


class _Z4(G.Grid):
    @property
    def z_hi(self):
        return 4


GRID4 = _Z4(step=1.0, min_lon=0.0, max_lon=3.0, min_lat=0.0, max_lat=3.0)


def test_hand_worked_scores(spark):
    counts = _counts(spark, [(0, 0, 1, 4), (1, 1, 2, 2), (2, 0, 2, 1), (3, 3, 4, 1)])
    assert GRID4.n_cells == 64
    m = G.grid_moments(counts, GRID4).first()
    assert m.n == 64 and m.mean == pytest.approx(0.125) and m.std == pytest.approx(0.572822, abs=1e-6)
    ranked = G.rank_by_score(G.gi_star_scores(counts, GRID4)).orderBy("rank").collect()
    got = [(r.x, r.y, r.z, r.cnt, r.w, r.sum_w, round(r.gi, 6)) for r in ranked]
    assert got == [(0, 0, 1, 4, 8, 6, 3.273268), (1, 1, 2, 2, 27, 7, 1.58919),
                   (2, 0, 2, 1, 18, 3, 0.361158), (3, 3, 4, 1, 8, 1, 0.0)]


def test_binning_floors_in_double(spark):
    ev = spark.createDataFrame([(dt.datetime(2025, 1, 5, 1), -73.985, 0.29),
                                (dt.datetime(2025, 2, 5, 1), -73.695, 40.9)], "ts timestamp_ntz, x double, y double")
    cells = G.assign_grid_cells(ev).collect()
    assert (cells[0].x, cells[0].y, cells[0].z) == (-7399, 28, 5)
    assert cells[1].z == 5 and cells[1].x == -7370
    assert G.clip_study_area(G.assign_grid_cells(ev)).count() == 1


def test_empty_input_gives_no_scores(spark):
    counts = _counts(spark, [])
    assert G.gi_star_scores(counts).count() == 0
    m = G.grid_moments(counts).first()
    assert (m.mean, m.std) == (0.0, 0.0)


def test_sparse_scores_equal_a_dense_computation(spark):
    rnd = random.Random(3)
    grid = GRID4
    cells = {}
    for _ in range(30):
        c = (rnd.randint(0, 3), rnd.randint(0, 3), rnd.randint(1, 4))
        cells[c] = cells.get(c, 0) + rnd.randint(1, 5)
    n = grid.n_cells
    vals = {c: cells.get(c, 0) for c in itertools.product(range(4), range(4), range(1, 5))}
    mean = sum(vals.values()) / n
    std = math.sqrt(sum(v * v for v in vals.values()) / n - mean * mean)
    want = {}
    for c in cells:
        block = [(c[0] + a, c[1] + b, c[2] + e) for a in (-1, 0, 1) for b in (-1, 0, 1) for e in (-1, 0, 1)]
        inside = [b for b in block if b in vals]
        w, s = len(inside), sum(vals[b] for b in inside)
        want[c] = (s - mean * w) / (std * math.sqrt((n * w - w * w) / (n - 1)))
    got = G.gi_star_scores(_counts(spark, [(*c, v) for c, v in cells.items()]), grid).collect()
    assert {(r.x, r.y, r.z): pytest.approx(r.gi) for r in got} == {
        c: pytest.approx(g) for c, g in want.items()}


def test_degenerate_divisor_gives_null(spark):
    one = G.Grid(step=1.0, min_lon=0.0, max_lon=0.0, min_lat=0.0, max_lat=0.0)

    class _OneDay(type(one)):
        @property
        def z_hi(self):
            return 1

    g = _OneDay(step=1.0, min_lon=0.0, max_lon=0.0, min_lat=0.0, max_lat=0.0)
    got = G.gi_star_scores(_counts(spark, [(0, 0, 1, 3)]), g).first()
    assert got.w == 1 and got.gi is None


def test_ranking_has_no_gaps(spark, data_root):
    ranks = sorted(r["rank"] for r in H.hotspot_ranking(spark, data_dir("sf0.001")).collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_flagship_leader(spark, data_root):
    top = H.hotspot_top_k(spark, data_dir("sf0.001"), k=1).first()
    assert top["rank"] == 1 and top.gi is not None


SQL_BACKED_JOBS = [
    (H.assign_grid_cells, H.CELLS_OF_PICKUPS_SQL), (H.clip_study_area, H.CLIPPED_CELLS_SQL),
    (H.cell_counts, H.CELL_COUNTS_SQL), (H.grid_moments, H.GRID_MOMENTS_SQL),
    (H.neighborhood_sums, H.NEIGHBORHOOD_SUMS_SQL), (H.gi_star_scores, H.GI_STAR_SCORES_SQL),
    (H.hotspot_ranking, H.HOTSPOT_RANKING_SQL), (H.hotspot_top_k, H.HOTSPOT_TOP_50_SQL),
    (H.hotspot_ranking_day_of_year, H.HOTSPOT_RANKING_DAY_OF_YEAR_SQL),
    (H.hotspot_ranking_fine_grid, H.HOTSPOT_RANKING_FINE_GRID_SQL),
    (H.hotspot_significant_cells, H.SIGNIFICANT_HOT_CELLS_SQL),
    (H.zone_hot_cell_counts, H.ZONE_HOT_CELLS_SQL), (H.trip_quality_report, H.TRIP_QUALITY_SQL),
    (H.approx_heavy_cells, H.APPROX_HEAVY_CELLS_SQL),
    (H.hotspot_persistence, H.HOTSPOT_PERSISTENCE_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_BACKED_JOBS, ids=[j.__name__ for j, _ in SQL_BACKED_JOBS])
@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_grid_jobs_match_duckdb_sql(spark, data_root, job, sql, sf):
    d = data_dir(sf)
    got, want = compare(job(spark, d), sql, d)
    assert diff(got, want) == ""


def test_significant_cells_p_values(spark, data_root):
    rows = H.hotspot_significant_cells(spark, data_dir("sf0.001")).collect()
    assert rows and all(r.p_value <= 0.025 and r.gi >= 1.96 for r in rows)
    for r in rows:
        assert r.p_value == pytest.approx(0.5 * math.erfc(r.gi / math.sqrt(2)), rel=1e-6)


def test_normal_upper_tail_on_both_sides(spark):
    at = [-9.0, -3.0, -0.1, 0.0, 0.5, 1.96, 2.82, 2.83, 4.0, 9.0, 30.0]
    rows = spark.createDataFrame([(z,) for z in at], "z double").select("z", normal_upper_tail(F.col("z")).alias("p")).collect()
    for r in rows:
        assert r.p == pytest.approx(0.5 * math.erfc(r.z / math.sqrt(2)), rel=1e-11)
