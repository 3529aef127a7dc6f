import shutil

import pytest

from tessera.operators import grid as G
from tessera.operators import kv as K
from tessera.operators import reports as R
from tessera.plans.inputs import pickup_events, zone_rects
from tessera.streaming import jobs as S
from tests.compare import data_dir, rows_of


def _split(spark, src, name, folder, parts):
    """Write table ``name`` as ``parts`` files named ``<name>-<i>.parquet``."""
    df = spark.read.parquet(f"{src}/{name}.parquet")
    pieces = df.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, p in enumerate(pieces):
        out = folder / f"stage-{name}-{i}"
        p.coalesce(1).write.parquet(str(out))
        part = next(out.glob("part-*.parquet"))
        paths.append((part, f"{name}-{i}.parquet"))
    return paths


def _arrive(paths, into, upto):
    into.mkdir(exist_ok=True)
    for part, target in paths[:upto]:
        if not (into / target).exists():
            shutil.copy(part, into / target)


@pytest.fixture(scope="module")
def src(data_root):
    return data_dir("odd")


def test_cell_counts_survive_a_restart(spark, src, tmp_path):
    paths = _split(spark, src, "trip_records", tmp_path, 3)
    feed = tmp_path / "feed"
    state = str(tmp_path / "state")
    _arrive(paths, feed, 1)
    S.run_cell_counts(spark, str(feed), state, max_files=1)
    _arrive(paths, feed, 3)
    got = S.run_cell_counts(spark, str(feed), state, max_files=1)
    S.run_cell_counts(spark, str(feed), state, max_files=1)
    want = G.cell_counts(pickup_events(spark, src))
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_hotspot_ranking_refreshes_per_batch(spark, src, tmp_path):
    paths = _split(spark, src, "trip_records", tmp_path, 2)
    feed = tmp_path / "feed"
    _arrive(paths, feed, 2)
    got = S.run_hotspot_ranking(spark, str(feed), str(tmp_path / "state"), max_files=1)
    want = G.rank_by_score(G.gi_star_scores(G.cell_counts(pickup_events(spark, src)))).select(
        "rank", "x", "y", "z")
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_zone_counts_stream(spark, src, tmp_path):
    paths = _split(spark, src, "trip_records", tmp_path, 2)
    feed = tmp_path / "feed"
    state = str(tmp_path / "state")
    _arrive(paths, feed, 1)
    zones = zone_rects(spark, src, strict=True)
    S.run_zone_counts(spark, str(feed), zones, state)
    _arrive(paths, feed, 2)
    got = S.run_zone_counts(spark, str(feed), zones, state)
    from tessera.plans.spatial import zone_counts
    assert rows_of(got.collect()) == rows_of(zone_counts(spark, src).collect())


def test_daily_activity_from_two_streams(spark, src, tmp_path):
    feed = tmp_path / "feed"
    for name in ("submissions", "comments"):
        _arrive(_split(spark, src, name, tmp_path, 2), feed, 2)
    got = S.run_daily_activity(spark, str(feed), str(tmp_path / "state"), max_files=1)
    subs = spark.read.parquet(f"{src}/submissions.parquet")
    coms = spark.read.parquet(f"{src}/comments.parquet")
    assert rows_of(got.collect()) == rows_of(R.daily_activity(subs, coms).collect())


def test_cell_store_stream_keeps_largest_seq_when_late(spark, src, tmp_path):
    rows = spark.read.parquet(f"{src}/entity_rows.parquet")
    feed = tmp_path / "feed"
    feed.mkdir()
    # later writes arrive first: the high half of seq, then the low half
    high = rows.where("seq > 600").coalesce(1)
    low = rows.where("seq <= 600").coalesce(1)
    state = str(tmp_path / "state")
    for i, part in enumerate((high, low)):
        out = tmp_path / f"stage-{i}"
        part.write.parquet(str(out))
        shutil.copy(next(out.glob("part-*.parquet")), feed / f"entity_rows-{i}.parquet")
        got = S.run_kv_ingest(spark, str(feed), state)
    want = K.kv_ingest(rows)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_comment_validation_passes_repeats_once(spark, src, tmp_path):
    paths = _split(spark, src, "comments", tmp_path, 3)
    feed = tmp_path / "feed"
    state = str(tmp_path / "state")
    subs = spark.read.parquet(f"{src}/submissions.parquet")
    authors = spark.read.parquet(f"{src}/authors.parquet")
    _arrive(paths, feed, 2)
    S.run_comment_validation(spark, str(feed), subs, authors, state)
    _arrive(paths, feed, 3)
    got = S.run_comment_validation(spark, str(feed), subs, authors, state)
    comments = spark.read.parquet(f"{src}/comments.parquet").distinct()
    want = S.comment_status(comments, subs, authors)
    assert rows_of(got.collect()) == rows_of(want.select("comment_id", "submission_id", "status").collect())
    clean, quarantine = (spark.read.parquet(f"{state}/comments/kind={kind}") for kind in ("clean", "quarantine"))
    assert rows_of(clean.drop("epoch").collect()) == rows_of(want.where("status = 'accepted'").collect())
    assert rows_of(quarantine.drop("epoch").collect()) == rows_of(want.where("status <> 'accepted'").collect())


def test_tables_stored_as_folders_are_streamed(spark, src, tmp_path):
    feed = tmp_path / "feed"
    for name in ("trip_records", "entity_rows"):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(str(feed / f"{name}.parquet"))
    got = S.run_cell_counts(spark, str(feed), str(tmp_path / "cells"), max_files=2)
    assert rows_of(got.collect()) == rows_of(G.cell_counts(pickup_events(spark, src)).collect())
    got = S.run_kv_ingest(spark, str(feed), str(tmp_path / "store"), max_files=1)
    want = rows_of(K.kv_ingest(spark.read.parquet(f"{src}/entity_rows.parquet")).collect())
    assert rows_of(got.collect()) == want
    # a batch that was written but not recorded is replayed and changes nothing
    last = sorted((tmp_path / "store" / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))[-1]
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)
    assert rows_of(S.run_kv_ingest(spark, str(feed), str(tmp_path / "store")).collect()) == want
    assert rows_of(S.compact_cells(spark, str(tmp_path / "store"), str(tmp_path / "one")).collect()) == want


@pytest.mark.parametrize("scores", [(1, 2), (-1, -2)])
def test_feeds_that_are_all_clean_or_all_bad(spark, tmp_path, scores):
    columns = "comment_id long, submission_id long, author_id long, body string, score int"
    rows = [(1, 1, 1, None, scores[0]), (1, 1, 1, "", scores[0]), (1, 1, 1, "", scores[0]), (2, 1, 1, "x", scores[1])]
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "feed" / "comments.parquet"))
    parents = spark.createDataFrame([(1, 1)], "submission_id long, author_id long")
    got = S.run_comment_validation(spark, str(tmp_path / "feed"), parents, parents, str(tmp_path / "state")).collect()
    status = "accepted" if scores[0] > 0 else "check"
    assert sorted(map(tuple, got)) == [(1, 1, status), (1, 1, status), (2, 1, status)]
