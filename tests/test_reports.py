import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import reports as R
from tessera.operators.layout import group_medians, with_global_rank
from tessera.plans import forum as FO
from tessera.plans import integrity as IN
from tessera.sources.sinks import write_clustered
from tests.compare import compare, data_dir, diff


def _ordered(df):
    return [tuple(r)[1:] for r in df.orderBy("rank").collect()]


def test_comment_volume(forum):
    a, r, s, c = forum
    assert _ordered(R.community_comment_volume(r, s, c)) == [(10, "a", 3), (20, "b", 0)]


def test_author_activity(forum):
    a, r, s, c = forum
    assert _ordered(R.author_activity(a, s, c)) == [
        (1, "ann", 2, 1, 3), (2, "bob", 1, 1, 2), (3, "bob", 0, 1, 1), (4, "dee", 0, 0, 0)]


def test_discussion_intensity(forum):
    a, r, s, c = forum
    got = [(row.submission_id, row.comments_per_score) for row in
           R.discussion_intensity(s, r, a).orderBy("rank").collect()]
    assert got == [(101, 2.0), (100, 0.5), (102, 0.0)]


def test_daily_activity(forum):
    a, r, s, c = forum
    got = [(row.day.day, row.submissions, row.comments, row.total_events)
           for row in R.daily_activity(s, c).orderBy("rank").collect()]
    assert got == [(2, 1, 1, 2), (3, 0, 2, 2), (1, 1, 0, 1)]
    assert all(row.day.hour == 0 for row in R.daily_activity(s, c).collect())


def test_contribution_groups_by_names(forum):
    a, r, s, c = forum
    assert _ordered(R.community_author_contribution(c, s, r, a)) == [("a", "bob", 2), ("a", "ann", 1)]


def test_top_authors_spreads_a_hot_community(spark):
    rows = [("hot", f"u{i:03d}", i) for i in range(300)] + [("cold", "z", 1), ("cold", None, 5)]
    counts = spark.createDataFrame(rows, "subreddit string, author string, comment_count long")
    from tessera.operators.layout import top_k_per_group
    top = top_k_per_group(counts, ["subreddit"], [F.col("comment_count").desc(),
                                                  F.col("author").asc_nulls_last()], 3, salt_buckets=8)
    got = sorted((r.subreddit, r.position, r.author) for r in top.collect())
    assert got == [("cold", 1, None), ("cold", 2, "z"), ("hot", 1, "u299"), ("hot", 2, "u298"),
                   ("hot", 3, "u297")]


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = with_global_rank(df, [F.col("v").desc()]).collect()
    assert sorted((r["rank"], r.v) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]


SQL_BACKED_JOBS = [
    (FO.community_comment_volume, FO.COMMENT_VOLUME_SQL), (FO.author_activity, FO.AUTHOR_ACTIVITY_SQL),
    (FO.discussion_intensity, FO.DISCUSSION_INTENSITY_SQL), (FO.daily_activity, FO.DAILY_ACTIVITY_SQL),
    (FO.community_author_contribution, FO.AUTHOR_CONTRIBUTION_SQL),
    (FO.top_authors_per_subreddit, FO.TOP_AUTHORS_SQL),
    (FO.stored_comment_count_drift, FO.COMMENT_COUNT_DRIFT_SQL),
    (FO.subreddit_daily_activity, FO.SUBREDDIT_DAILY_SQL), (FO.namesake_authors, FO.NAMESAKES_SQL),
    (FO.materialize_table, FO.SUBMISSIONS_AS_GIVEN_SQL), (FO.write_clustered, FO.SUBMISSIONS_AS_GIVEN_SQL),
    (FO.forum_reports_refresh, FO.REPORT_SIZES_SQL), (FO.community_overlap, FO.COMMUNITY_OVERLAP_SQL),
    (IN.community_health_report, IN.COMMUNITY_HEALTH_SQL),
    (FO.author_activity_by_month, FO.AUTHOR_ACTIVITY_BY_MONTH_SQL),
    (FO.community_recommendations, FO.COMMUNITY_RECOMMENDATIONS_SQL), (FO.author_retention, FO.AUTHOR_RETENTION_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_BACKED_JOBS, ids=[j.__name__ for j, _ in SQL_BACKED_JOBS])
@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_forum_jobs_match_duckdb_sql(spark, data_root, job, sql, sf):
    d = data_dir(sf)
    got, want = compare(job(spark, d), sql, d)
    assert diff(got, want) == ""


def test_ranked_reports_order_equals_reference_order(spark, data_root):
    d = data_dir("odd")
    from tests.compare import duck
    got = [tuple(r) for r in FO.author_activity(spark, d).orderBy("rank").select(
        "rank", "total_activity", "author_name").collect()]
    want = duck(d).execute(f"SELECT rank, total_activity, author_name FROM ({FO.AUTHOR_ACTIVITY_SQL}) "
                           "ORDER BY rank").fetchall()
    assert got == want


def test_clustered_table_records_layout(spark, data_root):
    df = FO.write_clustered(spark, data_dir("sf0.001"))
    table = [t for t in spark.catalog.listTables() if t.name.startswith("forum_submissions_by_community")]
    assert table
    desc = spark.sql(f"DESCRIBE TABLE EXTENDED {table[-1].name}").collect()
    assert "clustering.columns=subreddit_id,created_utc" in " ".join(f"{r[0]} {r[1]}" for r in desc)
    assert df.count() == spark.read.parquet(f"{data_dir('sf0.001')}/submissions.parquet").count()


def test_busy_community_takes_several_files_and_lookups_skip_the_others(spark, tmp_path):
    rows = spark.range(8000).select(F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50).alias("place"), "id")
    df = write_clustered(rows, "clustered_by_place", str(tmp_path / "t"), ["place", "id"], files=16)
    files = df.groupBy(F.input_file_name().alias("file")).agg(
        F.min("place").alias("low"), F.max("place").alias("high"), F.count("*").alias("n")).collect()
    holding = lambda place: [f for f in files if f["low"] <= place <= f["high"]]
    assert len(holding(7)) >= 6 and max(f["n"] for f in files) < 2000
    assert len(holding(49)) <= 2 and sum(f["n"] for f in files) == 8000
    spark.sql("DROP TABLE clustered_by_place")


def test_materialize_twice_leaves_one_copy(spark, data_root):
    d = data_dir("sf0.001")
    first = FO.materialize_table(spark, d).count()
    assert first == spark.read.parquet(f"{d}/submissions.parquet").count()
    assert FO.materialize_table(spark, d).count() == first


@pytest.mark.parametrize("width", [1, 3, 64])
def test_overlap_of_accounts_active_everywhere(spark, width):
    # made-up comments: account 1 writes in all 20 communities, the others in three each
    wrote = [(1, c) for c in range(20)] + [(a, (a * k) % 20) for a in range(2, 40) for k in (1, 3, 7)]
    comments = spark.createDataFrame([(c, a) for a, c in wrote] + [(0, None), (99, 1)], "submission_id long, author_id long")
    posts = spark.createDataFrame([(c, c) for c in range(20)], "submission_id long, subreddit_id long")
    people = {c: {a for a, b in wrote if b == c} for c in range(20)}
    want = {(a, b): (len(people[a] & people[b]), len(people[a] & people[b]) / len(people[a] | people[b]))
            for a in people for b in people if a < b}
    got = R.community_overlap(comments, posts, width)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.collect()} == want


def test_medians_of_a_group_that_holds_most_rows(spark):
    rows = [(1, float(v % 97), v) for v in range(3000)] + [(2, 5.0, 1), (2, 8.0, 2), (3, -1.0, 1), (4, None, 1)]
    df = spark.createDataFrame(rows, "g int, v double, t int")
    got = {r["g"]: r["median"] for r in group_medians(df, "g", "v", "t").collect()}
    values = sorted(v for g, v, _ in rows if g == 1)
    assert got == {1: (values[1499] + values[1500]) / 2, 2: 6.5, 3: -1.0}
    spread = with_global_rank(df, [F.col("g"), F.col("v"), F.col("t")]).where("g = 1")
    assert spread.select(F.spark_partition_id()).distinct().count() >= 3


def test_community_health_by_hand(spark, forum):
    _, subreddits, submissions, comments = forum
    got = {r["subreddit_id"]: tuple(r)[2:] for r in R.community_health(subreddits, submissions, comments).collect()}
    # post 100 was answered after one day, post 101 after one day, post 102 has no answer
    assert got == {10: (2, 3, 3, 0, 1440.0), 20: (1, 0, 0, 1, None), 30: (0, 0, 0, 0, None)}


def test_distinct_commenters_quantiles_and_links_by_hand(forum):
    _, _, submissions, comments = forum
    assert [tuple(r) for r in R.approx_distinct_commenters(comments, submissions).collect()] == [(10, 3.0)]
    assert [tuple(r) for r in R.approx_distinct_commenters(comments, submissions, rsd=0.01).collect()] == [(10, 3.0)]
    scored = comments.withColumn("score", (F.col("comment_id") - 999).cast("int"))
    assert [tuple(r) for r in R.approx_comment_score_quantiles(scored, submissions).collect()] == [(10, 3, 2, 3)]
    links = R.interaction_edges(comments.unionByName(comments.where("comment_id = 1000")), submissions)
    assert sorted(map(tuple, links.collect())) == [(1, 2, 1), (2, 1, 2), (3, 1, 1)]


def test_recommendations_by_hand(spark):
    # community 1: authors 1, 2, 3; 2: authors 1, 2; 3: author 3; 4: author 4
    wrote = [(1, 1), (1, 2), (2, 1), (2, 2), (2, 2), (3, 1), (3, 3), (4, 4), (5, 3), (None, 4)]
    comments = spark.createDataFrame(wrote, "author_id long, submission_id long")
    posts = spark.createDataFrame([(i, i) for i in range(1, 5)], "submission_id long, subreddit_id long")
    got = R.community_recommendations(comments, posts).collect()
    # likeness: 1 and 2 share 2 of 3 authors, 1 and 3 share 1 of 4
    assert sorted(map(tuple, got)) == [(1, 1, 3, 250000), (2, 1, 3, 250000), (3, 1, 2, 666666), (5, 1, 1, 250000)]


def test_recommendations_copy_the_smaller_side():
    from tessera.operators.likeness import BLOCK_ROWS, GROUPS, groups_and_blocks
    # few communities: their table goes to every block, so authors needn't go to many groups
    assert groups_and_blocks(100, 50_000) == (1, GROUPS)
    assert groups_and_blocks(100_000, 50_000) == (GROUPS, 1)
    for communities, tastes in [(0, 0), (1, 1), (2500, 50_000), (2500, 10 * BLOCK_ROWS), (10**6, 10 * BLOCK_ROWS)]:
        groups, blocks = groups_and_blocks(communities, tastes)
        assert 1 <= groups <= GROUPS <= groups * blocks and blocks * BLOCK_ROWS >= tastes


def test_recommendations_of_odd_rows(spark):
    comments = spark.createDataFrame([(1, 1), (1, 2), (1, 2), (2, 1), (None, 1), (3, None), (4, 9)], "author_id long, submission_id long")
    posts = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (9, None), (None, 3)], "submission_id long, subreddit_id long")
    assert [tuple(r) for r in R.community_recommendations(comments, posts).collect()] == [(2, 1, 2, 500000)]
    assert R.community_recommendations(comments.limit(0), posts).count() == 0


@pytest.mark.parametrize("cells", [80, 700, 1 << 24])
def test_recommendations_make_no_row_for_each_pair(spark, monkeypatch, cells):
    from tessera.operators import likeness
    rnd = random.Random(3)
    wrote = {(a, rnd.randrange(40)) for a in range(1, 60) for _ in range(rnd.randrange(1, 7))} | {(0, c) for c in range(39)}
    comments = spark.createDataFrame(sorted(wrote), "author_id long, submission_id long")
    posts = spark.createDataFrame([(i, i) for i in range(40)], "submission_id long, subreddit_id long")
    who = {c: {a for a, d in wrote if d == c} for c in range(40)}
    alike = lambda c, d: 1_000_000 * len(who[c] & who[d]) // len(who[c] | who[d])
    want = set()
    for author in {a for a, _ in wrote}:
        own = {c for c in who if author in who[c]}
        best = sorted((-sum(alike(c, d) for c in own), d) for d in set(who) - own)
        want |= {(author, i, d, -s) for i, (s, d) in enumerate(best[:5], 1) if s < 0}
    # many blocks of authors, and strips of two communities or more that meet them one by one or together
    monkeypatch.setattr(likeness, "BLOCK_ROWS", 20)
    monkeypatch.setattr(likeness, "GROUPS", 6)
    found = likeness.most_alike
    monkeypatch.setattr(R, "most_alike", lambda *args: found(*args, cells=cells))
    assert set(map(tuple, R.community_recommendations(comments, posts).collect())) == want


def test_retention_by_hand(spark):
    import datetime as dt
    at = lambda *day: dt.datetime(*day, 23, 59)
    posts = [(1, at(2024, 1, 31)), (1, at(2024, 1, 31)), (2, at(2024, 1, 1)), (None, at(2023, 1, 1)), (3, None)]
    comments = [(1, at(2024, 4, 1)), (3, at(2024, 2, 29)), (3, at(2024, 4, 2))]
    rows = lambda r: spark.createDataFrame(r, "author_id long, created_utc timestamp_ntz")
    got = R.author_retention(rows(posts), rows(comments)).orderBy("cohort", "month").collect()
    assert [(r.cohort.month, r.month.month, r.cohort_size, r.active, r.retained) for r in got] == [
        (1, 1, 2, 2, 1.0), (1, 2, 2, 0, 0.0), (1, 4, 2, 1, 0.5), (2, 2, 1, 1, 1.0), (2, 4, 1, 1, 1.0)]
