import pytest
from pyspark.sql import functions as F

from tessera.operators import integrity as I
from tessera.plans import integrity as J
from tests.compare import compare, data_dir, diff


def _tables(forum):
    a, r, s, c = forum
    return {"authors": a, "subreddits": r, "submissions": s, "comments": c}


def test_delete_restrict_refuses_and_allows(forum, spark):
    t = _tables(forum)
    refs = {"submissions": t["submissions"], "comments": t["comments"]}
    blocked, _ = I.delete_restrict(t["authors"], refs, spark.createDataFrame([(3,)], "author_id long"))
    assert [r.deleted for r in blocked.collect()] == [False]
    allowed, new = I.delete_restrict(t["authors"], refs, spark.createDataFrame([(4,)], "author_id long"))
    assert [r.deleted for r in allowed.collect()] == [True]
    assert sorted(r.author_id for r in new.collect()) == [1, 2, 3]


def test_delete_cascade_takes_comments(forum, spark):
    t = _tables(forum)
    batch = spark.createDataFrame([(100,)], "submission_id long")
    deleted, subs, coms = I.delete_cascade(t["submissions"], t["comments"], batch,
                                           "submission_id", "comment_id")
    assert sorted(tuple(r) for r in deleted.collect()) == [
        ("comments", 1000), ("comments", 1001), ("submissions", 100)]
    assert [r.comment_id for r in coms.collect()] == [1002]


def test_key_change_follows_references(forum, spark):
    t = _tables(forum)
    mapping = spark.createDataFrame([(1, 9)], "old long, new long")
    changes, new, clash = I.update_key_cascade(t, mapping, "authors", "author_id",
                                               {"submissions": "submission_id", "comments": "comment_id"})
    assert sorted(tuple(r) for r in changes.collect()) == [
        ("authors", 9, 1, 9), ("comments", 1002, 1, 9), ("submissions", 100, 1, 9),
        ("submissions", 102, 1, 9)]
    assert spark.range(1).select(clash).first()[0] == 0
    orphans = I.orphans(new["submissions"], "author_id", new["authors"], "author_id")
    assert orphans.count() == 0


def test_clean_tables_have_no_violations(forum):
    summary = I.load_summary(_tables(forum)).collect()
    assert [r.n_violations for r in summary] == [0, 0, 0, 0]


def test_validated_load_refuses_dirty_tables(spark, data_root, tmp_path):
    tables = J.forum_tables(spark, data_dir("sf0.001"))
    with pytest.raises(J.ConstraintViolation) as refused:
        J.store_if_valid(spark, tables, str(tmp_path / "load"))
    assert "pk_comments" in refused.value.broken or refused.value.broken
    assert not (tmp_path / "load" / "forum_authors").exists()


def test_validated_load_writes_clean_tables(forum, spark, tmp_path):
    stored = J.store_if_valid(spark, _tables(forum), str(tmp_path / "clean"))
    assert sorted(r.table_name for r in stored.collect()) == ["authors", "comments", "submissions",
                                                               "subreddits"]
    assert spark.table("forum_community_comment_volume").count() == 2


SQL_BACKED_JOBS = [
    (J.check_primary_key, J.PRIMARY_KEY_SQL), (J.check_not_null, J.NOT_NULL_SQL),
    (J.check_foreign_key, J.FOREIGN_KEY_SQL), (J.check_row_rules, J.ROW_RULES_SQL),
    (J.forum_constraint_violations, J.CONSTRAINT_VIOLATIONS_SQL),
    (J.quarantine_load, J.QUARANTINE_COUNTS_SQL),
    (J.delete_restrict, J.DELETE_RESTRICT_SQL), (J.delete_cascade, J.DELETE_CASCADE_SQL),
    (J.update_key_cascade, J.UPDATE_KEY_CASCADE_SQL),
    (J.subreddit_delete_restrict, J.SUBREDDIT_DELETE_RESTRICT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_BACKED_JOBS, ids=[j.__name__ for j, _ in SQL_BACKED_JOBS])
@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_integrity_jobs_match_duckdb_sql(spark, data_root, job, sql, sf):
    d = data_dir(sf)
    got, want = compare(job(spark, d), sql, d)
    assert diff(got, want) == ""


def test_quarantine_rejects_children_of_rejected_parents(spark):
    # made-up rows for the test: post 1 is rejected, so its comment is an orphan
    t = {
        "authors": spark.createDataFrame([(1, "a", None)], "author_id long, author_name string, created_utc timestamp_ntz"),
        "subreddits": spark.createDataFrame([(5, "s", None, None, 1)], "subreddit_id long, display_name string, title string, created_utc timestamp_ntz, subscribers long"),
        "submissions": spark.createDataFrame([(1, 1, 5, "t", -3, None, 0), (2, 1, 5, "t", 1, None, 0)],
                                             "submission_id long, author_id long, subreddit_id long, title string, score int, created_utc timestamp_ntz, num_comments int"),
    }
    comments = spark.createDataFrame([(10, 1, 1, "x", 0, None), (11, 2, 1, "y", 0, None), (11, 2, 1, "y", 0, None)],
                                     "comment_id long, submission_id long, author_id long, body string, score int, created_utc timestamp_ntz")
    accepted = {}
    for name in ("authors", "subreddits", "submissions"):
        st = I.quarantine_status(t[name], name, accepted)
        accepted[name] = st.where(F.col("_status") == "accepted").drop("_status")
    got = sorted((r.comment_id, r._status) for r in I.quarantine_status(comments, "comments", accepted).collect())
    assert got == [(10, "orphan"), (11, "accepted")]


def test_cascading_delete_leaves_no_orphans(spark, data_root):
    t = J.forum_tables(spark, data_dir("odd"))
    batch = t["submissions"].where(F.col("score") < 0)
    _, subs, coms = I.delete_cascade(t["submissions"], t["comments"], batch, "submission_id",
                                     "comment_id")
    gone = batch.select("submission_id").distinct()
    assert coms.join(gone, "submission_id", "left_semi").count() == 0
    assert subs.join(gone, "submission_id", "left_semi").count() == 0
    kept = t["comments"].join(gone, "submission_id", "left_anti").count()
    assert coms.count() == kept


def test_the_batch_ends_with_an_error_and_carries_its_summary(spark, data_root):
    d = data_dir("odd")
    with pytest.raises(J.ConstraintViolation) as refused:
        J.validated_load(spark, d)
    got, want = compare(refused.value.summary, J.LOAD_SUMMARY_SQL, d)
    assert diff(got, want) == ""


def test_an_empty_table_has_no_quarantine_counts(spark, data_root, tmp_path):
    for name in ("authors", "subreddits", "submissions", "comments"):
        table = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        (table.limit(0) if name == "comments" else table).write.parquet(str(tmp_path / f"{name}.parquet"))
    counts = J.quarantine_load(spark, str(tmp_path)).collect()
    assert {r["table_name"] for r in counts} == {"authors", "subreddits", "submissions"}


def test_restricted_delete_of_communities(spark):
    from tessera.operators.integrity import delete_restrict
    communities = spark.createDataFrame([(1,), (2,), (3,)], "subreddit_id long")
    submissions = spark.createDataFrame([(10, 1), (11, 1), (12, None)], "submission_id long, subreddit_id long")
    for ids, refs, deleted in (([1, 2], [2, 0], False), ([2, 3], [0, 0], True)):
        batch = spark.createDataFrame([(i,) for i in ids], "subreddit_id long")
        report, left = delete_restrict(communities, {"submissions": submissions}, batch, key="subreddit_id")
        assert sorted(map(tuple, report.collect())) == [(i, n, deleted) for i, n in zip(ids, refs)]
        assert left.count() == 1


@pytest.mark.parametrize("mapping", [[(1, 2)], [(1, 8), (1, 9)], [(1, 9), (2, 9)]])
def test_key_changes_that_would_break_the_key_are_refused(forum, spark, mapping):
    _, _, clash = I.update_key_cascade(_tables(forum), spark.createDataFrame(mapping, "old long, new long"), "authors",
                                       "author_id", {"submissions": "submission_id", "comments": "comment_id"})
    assert spark.range(1).select(clash).first()[0] > 0


def test_a_refused_key_change_raises_and_stores_no_tables(forum, spark, tmp_path):
    for name, df in _tables(forum).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    # every author of the fixture lacks a creation time, so a shift by one runs into the next author
    with pytest.raises(ValueError, match="refused"):
        J.update_key_cascade(spark, str(tmp_path), shift=1)
