import pytest
from pyspark.sql import functions as F

from tessera.plans import hotspots as H
from tessera.plans import spatial as S
from tessera.sources.delimited import load_point_file, load_rect_file, load_trip_file
from tests.compare import data_dir, rows_of


def _tab_file(df, col, path):
    df.select(F.coalesce(F.col(col), F.lit("")).alias("v")).coalesce(1).write.text(str(path))
    return str(path)


def test_point_and_rect_files_load_like_the_tables(spark, data_root, tmp_path):
    d = data_dir("odd")
    poi = spark.read.parquet(f"{d}/poi_points.parquet")
    zones = spark.read.parquet(f"{d}/zones.parquet")
    pts = load_point_file(spark, _tab_file(poi, "geom", tmp_path / "poi")).rows
    want = S.load_points(spark, d)
    assert rows_of(pts.select("x", "y").collect()) == rows_of(want.select("x", "y").collect())
    rects = load_rect_file(spark, _tab_file(zones, "rect", tmp_path / "zones")).rows
    want = S.load_rectangles(spark, d)
    assert rows_of(rects.select("rectangle", "min_x", "max_y").collect()) == rows_of(
        want.select("rectangle", "min_x", "max_y").collect())


def test_fail_policy_raises_on_bad_rows(spark, tmp_path):
    (tmp_path / "p").mkdir()
    # made-up point text for the test
    (tmp_path / "p" / "a.tsv").write_text("1,2\tname\n(1,2)\tother\n")
    assert load_point_file(spark, str(tmp_path / "p")).rows.count() == 1
    with pytest.raises(ValueError):
        load_point_file(spark, str(tmp_path / "p"), on_error="fail")


def test_trip_file_fields(spark, tmp_path):
    (tmp_path / "t").mkdir()
    # made-up trip lines for the test
    (tmp_path / "t" / "a.csv").write_text("a;2024-01-05 08:30:00;b;c;d;(-73.98,40.75)\n"
                                          "a;bad;b;c;d;(-73.98,40.75)\n")
    loaded = load_trip_file(spark, str(tmp_path / "t"))
    assert loaded.rows.count() == 1 and loaded.quarantine.first().reason == "bad_time"


def test_query_counts_from_files_equal_table_counts(spark, data_root, tmp_path):
    d = data_dir("odd")
    trips = spark.read.parquet(f"{d}/trip_records.parquet")
    files = [_tab_file(trips, "pickup_point", tmp_path / "trips"),
             _tab_file(spark.read.parquet(f"{d}/zones.parquet"), "rect", tmp_path / "zones"),
             _tab_file(spark.read.parquet(f"{d}/poi_points.parquet"), "geom", tmp_path / "poi")]
    got = {r.query: r["count"] for r in S.spatial_query_counts_from_files(spark, *files).collect()}
    want = {r.query: r["count"] for r in S.spatial_query_counts(spark, d).collect()}
    assert got == want


def test_query_batch_takes_its_own_parameters(spark, data_root):
    d = data_dir("odd")
    own = dict(rect="-73.95,40.70,-74.00,40.78", centre=(-73.97, 40.76), radius=0.02, pair_distance=0.0005)
    got = {r.query: r["count"] for r in S.spatial_query_counts(spark, d, **own).collect()}
    assert got["range_query"] == S.range_query(spark, d, own["rect"]).count()
    assert got["distance_query"] == S.distance_query(spark, d, own["centre"], own["radius"]).count()
    assert got["distance_join_query"] == S.distance_join_pairs(spark, d, own["pair_distance"]).count()


def test_zone_counts_from_files(spark, tmp_path):
    # made-up trips and zones for the test
    (tmp_path / "trips.csv").write_text("a;t;b;c;d;(1,1)\na;t;b;c;d;(2,2)\na;t;b;c;d;(1,1,1)\na;t\n")
    (tmp_path / "zones.tsv").write_text("0,0,2,2\tsouth\n0,0,1,1\tsmall\n5,5,6,6\tempty\n0,0,2\tbroken\n")
    got = S.zone_counts_from_files(spark, str(tmp_path / "trips.csv"), str(tmp_path / "zones.tsv"))
    assert [tuple(r) for r in got.collect()] == [("0,0,1,1", 1), ("0,0,2,2", 2)]


def test_trip_files_with_quotes_and_line_breaks_feed_both_analyses(spark, tmp_path):
    # made-up trips: quoted separators, quotes and line breaks, an unreadable time, a point with three fields
    (tmp_path / "trips.csv").write_text(
        'a;2025-01-05 08:30:00;"x;y";c;d;(-73.985,40.755)\n'
        'b;"bad ""time""\nover lines";v;c;d;"(-73.985,\n40.755)"\n'
        'c;2025-01-05 09:30:00;v;c;d;(-73.985,40.755,1)\nd;;v;c;d;\n')
    (tmp_path / "zones.tsv").write_text('-74,40,-73,41\tcity\n"-74,40,-73,\n41"\tsame\n0,0,1,1\tfar\n')
    got = H.analyse_trip_files(spark, str(tmp_path / "trips.csv"), str(tmp_path / "zones.tsv"), str(tmp_path / "out"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        ("cell", 1, None, None, -7399, 4075, 5), ("zone", 1, "-74,40,-73,\n41", 2, None, None, None),
        ("zone", 2, "-74,40,-73,41", 2, None, None, None)]
    skipped = spark.read.parquet(str(tmp_path / "out" / "skipped")).collect()
    assert {r["status"]: r["cnt"] for r in skipped} == {"bad_time": 2}
