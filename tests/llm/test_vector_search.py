import os
import re

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.impact_search import exact_top_k
from tessera.llm.neighbours import hashed, nearest_neighbours, rotated
from tessera.llm.vector_blocks import in_blocks, unpacked, whole_vectors

BAD = [(900, None), (901, []), (902, [1.0, None]), (903, [float("nan"), 1.0]), (904, [float("inf"), 1.0]),
       (905, [1.0, 2.0, 3.0])]


def all_pairs(ids, vectors, queries, k):
    """Each query's best by inner product, found by comparing it with every row."""
    out = {}
    for q in queries:
        scores = [(-(vectors[q] @ vectors[i]), ids[i]) for i in range(len(ids)) if ids[i] != ids[q]]
        out[ids[q]] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def results(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def stored_vectors(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet")).orderBy("vec_id").collect()
    return [r["vec_id"] for r in table], np.array([r["embedding"] for r in table], dtype=float)


def test_exact_search_equals_all_pairs(spark, data_root):
    ids, vectors = stored_vectors(spark, data_root)
    got = results(jobs.top_inner_products(spark, os.path.join(data_root, "sf0.1")).collect())
    whole = np.floor(256 * vectors).astype(int)
    assert got == all_pairs(ids, whole, [i for i, v in enumerate(ids) if v % 50 == 0], 5)


def test_exact_search_of_odd_rows(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-2, 3, (300, 2)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + BAD, "vec_id long, embedding array<double>").withColumn("score", F.lit(1))
    got = results(exact_top_k(table, F.col("vec_id") % 10 == 0, scale=1).collect())
    want = all_pairs(list(range(300)), vectors.astype(int), range(0, 300, 10), 5)
    assert got == want
    few = results(exact_top_k(table.where("vec_id < 3 OR vec_id = 905"), F.lit(True)).collect())
    assert {q: len(v) for q, v in few.items()} == {0: 2, 1: 2, 2: 2}
    assert exact_top_k(table.limit(0), F.lit(True)).count() == 0


def test_recall_of_hashing(spark, data_root):
    ids, vectors = stored_vectors(spark, data_root)
    got = results(jobs.nearest_vectors(spark, os.path.join(data_root, "sf0.1")).collect())
    want = all_pairs(ids, vectors, [i for i, v in enumerate(ids) if v % 20 == 0], 20)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.93 * 20 * len(want)
    place = {i: n for n, i in enumerate(ids)}
    for q, found in got.items():
        assert found == sorted(found, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - vectors[place[q]] @ vectors[place[i]]) < 1e-12 for i, s in found)


def test_hashing_of_odd_rows(spark):
    same = [(i, [0.6, 0.8]) for i in range(50)]
    table = spark.createDataFrame(same + same[:3] + BAD + [(906, [0.0, 0.0])], "vec_id long, embedding array<double>")
    got = results(nearest_neighbours(table, F.col("vec_id").isin(0, 7, 905, 906), k=4).collect())
    assert {q: [i for i, _ in v] for q, v in got.items()} == {0: [1, 2, 3, 4], 7: [0, 1, 2, 3]}
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_few_vectors_are_all_found(spark):
    vectors = np.random.default_rng(2).normal(size=(15, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = results(nearest_neighbours(table, F.lit(True)).collect())
    want = all_pairs(list(range(15)), vectors, range(15), 20)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}


def test_recall_of_wide_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 768))
    vectors = centres[rng.integers(0, 30, 1500)] + 1.5 * rng.normal(size=(1500, 768))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = results(nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect())
    want = all_pairs(list(range(1500)), vectors, range(0, 1500, 50), 20)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)


def test_rotation_keeps_lengths_and_angles():
    v = np.random.default_rng(1).normal(size=(5, 48))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    turned = rotated(v, 3)
    assert np.allclose(turned @ turned.T, unit @ unit.T)


def test_vectors_are_hashed_once_and_shuffled_by_block(spark):
    table = spark.createDataFrame([(i, [1.0, i / 7]) for i in range(100)] + BAD, "vec_id long, embedding array<float>")
    placed = hashed(whole_vectors(table, "vec_id", "embedding"), 4)
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan(placed) and "Pandas" not in plan(placed)
    assert placed.count() == 4 * 101 and dict(placed.dtypes)["vector"] == "array<float>"
    # one group of nearly all rows, which no shuffle brings into a single task
    counts = spark.createDataFrame([(2, 9), (3, 1)], "dims int, blocks long")
    blocks = in_blocks(whole_vectors(table, "vec_id", "embedding"), ["dims"], counts)
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan(blocks))
    assert keys and all("block" in k for k in keys)
    found = {i: v.tolist() for r in blocks.where("dims = 2").collect() for i, v in zip(*unpacked(np.array(r.ids), np.array(r.vectors)))}
    assert found == {i: [1.0, float(np.float32(i / 7))] for i in range(100)}


def test_repeated_ids_count_once_in_a_block():
    ids, vectors = unpacked(np.array([5, 3, 5]), np.array([1.0, 2.0, 3.0, 4.0, 1.0, 2.0], np.float32))
    assert ids.tolist() == [3, 5] and vectors.tolist() == [[3.0, 4.0], [1.0, 2.0]] and vectors.dtype == np.float64


def test_single_precision_changes_no_result(spark):
    vectors = np.random.default_rng(4).normal(size=(700, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1, vectors[1].tolist()), (None, vectors[2].tolist())]
    single, double = (spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>") for kind in ("float", "double"))
    for search in (nearest_neighbours, exact_top_k):
        a, b = (results(search(t, F.col("vec_id") % 50 == 0).collect()) for t in (single, double))
        assert len(a) == 14 and {q: [i for i, _ in v] for q, v in a.items()} == {q: [i for i, _ in v] for q, v in b.items()}
