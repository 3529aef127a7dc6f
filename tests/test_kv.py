import pytest
from pyspark.sql import functions as F

from tessera.operators import kv as K
from tessera.plans import kv as KV
from tessera.sources.cell_store import change_store, read_ranges, read_store, write_store
from tests.compare import compare, data_dir, diff


@pytest.fixture()
def store(spark):
    rows = spark.createDataFrame([(1, "1", "one"), (2, "10", "ten"), (3, "2", "two"), (4, "20", "twenty"),
                                  (5, "", "skipped"), (6, "2", "TWO"), (7, None, "null")],
                                 "seq long, id string, display_name string")
    return K.kv_ingest(rows)


def test_ingest_last_write_wins(store):
    cells = {r.key: r.value for r in store.collect()}
    assert len(cells) == 8 and cells["2_display_name"] == "TWO" and cells["2_id"] == "2"


def test_multiget_in_request_order(spark, store):
    req = spark.createDataFrame([(0, "2_display_name"), (1, "9_id"), (2, "2_display_name")],
                                "pos long, key string")
    assert [r.value for r in K.kv_multiget(store, req).collect()] == ["TWO", "", "TWO"]


def test_range_scan_compares_whole_ids_by_bytes(store):
    assert [r.value for r in K.kv_range_scan(store, "1", "3").orderBy("rank").collect()] == [
        "ten", "one", "twenty", "TWO"]
    assert [r.value for r in K.kv_range_scan(store, "1", "2").orderBy("rank").collect()] == [
        "ten", "one", "TWO"]


def test_delete_single_cells_idempotently(spark, store):
    keys = spark.createDataFrame([("1_display_name",), ("1_display_name",), ("nope",)], "key string")
    once = K.kv_delete(store, keys)
    twice = K.kv_delete(once, keys)
    assert once.count() == twice.count() == 7
    assert once.where(F.col("key") == "1_id").count() == 1


def test_upsert_replaces_adds_and_skips_conflicts(spark, store):
    batch = spark.createDataFrame([("2_display_name", "2", "display_name", ""),
                                   ("3_id", "3", "id", "3"),
                                   ("1_display_name", "1", "display_name", "uno"),
                                   ("1_display_name", "1", "display_name", "eins")],
                                  "key string, id string, column_name string, value string")
    merged, conflicts = K.kv_upsert(store, batch)
    cells = {r.key: r.value for r in merged.collect()}
    assert cells["2_display_name"] == "" and cells["3_id"] == "3" and cells["1_display_name"] == "one"
    assert [r.key for r in conflicts.collect()] == ["1_display_name"]


def test_colliding_keys_are_reported(spark):
    rows = spark.createDataFrame([(1, "a_b", "x"), (2, "a", "y")], "seq long, id string, b_c string")
    writes = K.unpivot_cells(rows.withColumnRenamed("b_c", "c").withColumn("b_c", F.col("c")))
    assert "a_b_c" in [r.key for r in K.key_collisions(writes).collect()]


def test_missing_id_column_fails(spark):
    with pytest.raises(ValueError):
        K.kv_ingest(spark.createDataFrame([(1, "x")], "seq long, name string"))


SQL_BACKED_JOBS = [(KV.kv_ingest, KV.CELL_STORE_SQL), (KV.kv_upsert, KV.UPSERT_SQL),
               (KV.kv_multiget, KV.MULTIGET_SQL), (KV.kv_range_scan, KV.RANGE_SCAN_SQL),
               (KV.kv_delete, KV.DELETE_SQL)]


@pytest.mark.parametrize("job,sql", SQL_BACKED_JOBS, ids=[j.__name__ for j, _ in SQL_BACKED_JOBS])
@pytest.mark.parametrize("sf", ["odd", "sf0.001"])
def test_kv_jobs_match_duckdb_sql(spark, data_root, job, sql, sf):
    d = data_dir(sf)
    got, want = compare(job(spark, d), sql, d)
    assert diff(got, want) == ""


def test_store_is_laid_out_by_key(spark, data_root):
    store = KV.kv_ingest(spark, data_dir("sf0.001"))
    plan = store.where(F.col("key") == "x")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,x)]" in plan


def test_upsert_twice_equals_once(spark, store):
    batch = spark.createDataFrame([("2_display_name", "2", "display_name", "deux"),
                                   ("7_id", "7", "id", "7")],
                                  "key string, id string, column_name string, value string")
    once, _ = K.kv_upsert(store, batch)
    twice, _ = K.kv_upsert(once, batch)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_range_scan_filters_reach_stored_store(spark, data_root):
    store = KV.kv_ingest(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = K.kv_range_cells(store, "15", "2")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(id,15)" in plan and "LessThanOrEqual(id,2)" in plan
    assert "EqualTo(column_name,display_name)" in plan


def test_ingest_from_csv_keeps_file_order(spark, tmp_path):
    folder = tmp_path / "entities"
    folder.mkdir()
    # made-up entity rows for the test
    (folder / "a.csv").write_text("id,display_name\n1,one\n10,ten\n2,two\n20,twenty\n,skipped\n2,TWO\n")
    store = K.kv_ingest(K.read_entity_csv(spark, str(folder)))
    cells = {r.key: r.value for r in store.collect()}
    assert len(cells) == 8 and cells["2_display_name"] == "TWO"


def test_csv_without_id_column_fails(spark, tmp_path):
    folder = tmp_path / "no_id"
    folder.mkdir()
    (folder / "a.csv").write_text("name,display_name\nx,y\n")
    with pytest.raises(ValueError):
        K.read_entity_csv(spark, str(folder))


def test_prefix_scan_and_export_by_hand(spark, store):
    asked = spark.createDataFrame([("2",), ("2",), ("20",), ("",), ("9",), ("2_id_and_more",), (None,)], "prefix string")
    got = K.kv_scan_prefix(store, asked)
    assert "NestedLoop" not in got._jdf.queryExecution().executedPlan().toString()
    keys = sorted(r["key"] for r in store.collect())
    want = [(p, k) for p in ("", "2", "20") for k in keys if k.startswith(p)]
    assert [(r["prefix"], r["key"]) for r in got.orderBy("rank").collect()] == want
    left = K.kv_delete(store, spark.createDataFrame([("2_display_name",), ("10_id",), ("1_id",), ("1_display_name",)], "key string"))
    rows = {r["entity_id"]: (r["display_name"], r["cells"]) for r in K.wide_rows(left, ["display_name"]).collect()}
    assert rows == {"2": (None, 1), "10": ("ten", 1), "20": ("twenty", 2)}


def test_export_of_untouched_entities_is_their_last_row(spark):
    rows = [(1, "a", "x", None), (2, "b_c", "", "t"), (3, "a", None, "new"), (4, "", "skipped", "")]
    wide = spark.createDataFrame(rows, "seq long, id string, display_name string, title string")
    got = K.wide_rows(K.kv_ingest(wide), ["display_name", "title"])
    assert sorted(map(tuple, got.collect())) == [("a", "", "new", 3), ("b_c", "", "t", 3)]


@pytest.mark.parametrize("job,sql", [(KV.kv_scan_prefix, KV.SCAN_PREFIX_SQL), (KV.cell_store_export, KV.EXPORT_SQL),
                                     (KV.cell_change_log, KV.CHANGE_LOG_SQL)])
@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_prefix_scan_and_export_match_sql(spark, data_root, job, sql, folder):
    got, want = compare(job(spark, data_dir(folder)), sql, data_dir(folder))
    assert got and diff(got, want) == ""


def test_a_batch_rewrites_only_its_key_ranges(spark, tmp_path):
    root = str(tmp_path)
    cells = spark.range(400).selectExpr("lpad(id, 4, '0') AS key", "'i' AS id", "'c' AS column_name", "'old' AS value")
    first = write_store(cells, root, ranges=8)
    before = read_ranges(spark, first)
    assert len(before) == 8 and read_store(spark, first).count() == 400
    low, folder = before[3]
    new = spark.createDataFrame([(low, "i", "c", "new"), (low + "x", "i", "c", "added")], cells.schema)
    second = change_store(spark, first, root, new.select("key"), new)
    after = read_ranges(spark, second)
    assert [r for r in after if r not in before] == [(low, after[3][1])] and set(before) - set(after) == {(low, folder)}
    want, _ = K.kv_upsert(cells, new)
    assert sorted(map(tuple, read_store(spark, second).collect())) == sorted(map(tuple, want.collect()))
    assert read_store(spark, first).where("value <> 'old'").count() == 0


def test_ranges_can_be_emptied_and_filled_again(spark, tmp_path):
    root = str(tmp_path)
    cells = spark.createDataFrame([(k, "i", "c", "v") for k in "bcdefgh"], "key string, id string, column_name string, value string")
    version = write_store(cells, root, ranges=3)
    keys = lambda v: sorted(r["key"] for r in read_store(spark, v).collect())
    assert change_store(spark, version, root, cells.limit(0)) == version
    first = change_store(spark, version, root, cells.where("key < 'd'"))
    assert keys(first) == list("defgh")
    none = change_store(spark, first, root, cells)
    assert keys(none) == []
    again = change_store(spark, none, root, cells.limit(0), cells.where("key IN ('b', 'h')"))
    assert keys(again) == ["b", "h"]
    below = spark.createDataFrame([("a", "i", "c", "v")], cells.schema)
    assert keys(change_store(spark, again, root, below.select("key"), below)) == ["a", "b", "h"]


@pytest.mark.parametrize("bands", [1, 3, 40])
def test_changes_replay_to_every_state(spark, bands):
    values = ["a", "a", "A", "", "", "a", None, "b", "b ", "b"]
    rows = [(10 * i, "busy", v) for i, v in enumerate(values)] + [(45, "rare", None), (95, "rare", "")]
    writes = K.unpivot_cells(spark.createDataFrame(rows, "seq long, id string, name string"))
    log = sorted(map(tuple, K.change_log(writes, bands).collect()))
    assert [r for r in log if r[1] == "busy_name"] == [
        (0, "busy_name", None, "a"), (20, "busy_name", "a", "A"), (30, "busy_name", "A", ""), (50, "busy_name", "", "a"),
        (60, "busy_name", "a", ""), (70, "busy_name", "", "b"), (80, "busy_name", "b", "b "), (90, "busy_name", "b ", "b")]
    assert [r for r in log if r[1] != "busy_name"] == [
        (0, "busy_id", None, "busy"), (45, "rare_id", None, "rare"), (45, "rare_name", None, "")]


def test_change_log_of_nothing(spark):
    assert K.change_log(K.unpivot_cells(spark.createDataFrame([], "seq long, id string"))).collect() == []
