import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.geometry import parse_rect_literal, with_point, with_rect
from tessera.functions.timeparse import with_wall_clock_time
from tessera.sources.geo_text import load_trip_events, readable_points


def _points(spark, texts, **kw):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return {r.i: (r.x, r.y) for r in with_point(df, "t", **kw).collect()}


def test_lenient_points_strip_parentheses(spark):
    got = _points(spark, [" 1 , 2 ", "1,2,", "(1,2)", "1,2,3", "1", "a,b", None, "(,)", "NaN,1",
                          "( -73.9 , 40.7 )", "", "1e2,-.5", "Infinity,1"])
    assert got[0] == (1.0, 2.0) and got[1] == (1.0, 2.0) and got[2] == (1.0, 2.0)
    assert got[3] == (1.0, 2.0)
    assert got[9] == (-73.9, 40.7)
    assert got[11] == (100.0, -0.5)
    for bad in (4, 5, 6, 7, 8, 10, 12):
        assert got[bad] == (None, None)


def test_points_without_parenthesis_removal(spark):
    got = _points(spark, ["(1,2)", "1,2"], strip_parens=False)
    assert got[0] == (None, None) and got[1] == (1.0, 2.0)


def test_strict_points_need_exactly_two_fields(spark):
    got = _points(spark, ["1,2,3", "1,2", "(1,2)", "1,2,"], strict=True)
    assert got == {0: (None, None), 1: (1.0, 2.0), 2: (1.0, 2.0), 3: (1.0, 2.0)}


def test_rectangles_order_corners_and_keep_text(spark):
    df = spark.createDataFrame([(0, "3,4,1,1"), (1, "2,2,2,2"), (2, "1,2,3"), (3, "1,2,3,4,5"),
                                (4, "a,b,c,d"), (5, None), (6, " 0 , 0 , 2 , 2 ,")],
                               "i int, t string")
    got = {r.i: (r.min_x, r.min_y, r.max_x, r.max_y) for r in with_rect(df, "t").collect()}
    assert got[0] == (1.0, 1.0, 3.0, 4.0)
    assert got[1] == (2.0, 2.0, 2.0, 2.0)
    assert got[2] == (None,) * 4 and got[4] == (None,) * 4 and got[5] == (None,) * 4
    assert got[3] == (1.0, 2.0, 3.0, 4.0)
    assert got[6] == (0.0, 0.0, 2.0, 2.0)
    strict = {r.i: r.min_x for r in with_rect(df, "t", strict=True).collect()}
    assert strict[3] is None and strict[0] == 1.0
    assert parse_rect_literal("-73.90,40.80,-74.00,40.70") == (-74.0, 40.7, -73.9, 40.8)


def test_wall_clock_times_roll_over_and_reject_other_formats(spark):
    texts = ["2025-01-05 08:30:00", " 2025-01-05 8:30:00 ", "2025-02-31 10:00:00",
             "2025-03-12 10:52:32.250", "2025-01-27 09:59:49.5", "2025/01/14 21:39:22",
             "03/18/2025 22:23", "", None, "2025-01-05 24:00:00", "2025-01-05  08:30:00",
             "2025-01-05T08:30:00", "2025-01-05 08:30:00.1234567", "2024-12-31 23:59:59"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.ts for r in with_wall_clock_time(df, "t").collect()}
    assert got[0] == dt.datetime(2025, 1, 5, 8, 30)
    assert got[1] == dt.datetime(2025, 1, 5, 8, 30)
    assert got[2] == dt.datetime(2025, 3, 3, 10, 0)
    assert got[3] == dt.datetime(2025, 3, 12, 10, 52, 32, 250000)
    assert got[4] == dt.datetime(2025, 1, 27, 9, 59, 49, 500000)
    assert got[13] == dt.datetime(2024, 12, 31, 23, 59, 59)
    for bad in (5, 6, 7, 8, 9, 10, 11, 12):
        assert got[bad] is None, texts[bad]


def test_time_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2025-03-09 02:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        a = with_wall_clock_time(df, "t").first().ts
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    b = with_wall_clock_time(df, "t").first().ts
    assert a == b == dt.datetime(2025, 3, 9, 2, 30)


def test_trip_quarantine_reasons(spark):
    # made-up trip rows for the test
    trips = spark.createDataFrame([
        (1, "2025-01-05 08:30:00", "(-73.98,40.75)"),
        (2, "bad", "(-73.98,40.75)"),
        (3, "bad", "bad"),
        (4, "2025-01-05 08:30:00", "(,)"),
        (4, "2025-01-05 08:30:00", "(,)"),
    ], "trip_id long, pickup_at string, pickup_point string")
    loaded = load_trip_events(trips)
    assert [r.trip_id for r in loaded.rows.collect()] == [1]
    reasons = sorted((r.trip_id, r.reason) for r in loaded.quarantine.collect())
    assert reasons == [(2, "bad_time"), (3, "bad_time"), (4, "bad_point"), (4, "bad_point")]


def test_readable_points_filter_stays_above_the_parse(spark):
    df = spark.createDataFrame([(1, "1,2")], "id long, t string")
    plan = readable_points(df, "t", keep=("id",)).where(F.col("x") > 0)._jdf.queryExecution() \
        .optimizedPlan().toString()
    assert plan.count("RLIKE") == 2
