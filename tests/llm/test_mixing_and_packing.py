import os
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tessera.llm import jobs
from tessera.llm.mixing import pivot, share_out, with_copies
from tessera.llm.packing import ByteBpe, _pack_group, best_fit_decreasing, cut, fewest_bins, packed, token_pieces


def test_targets_stop_at_twice_the_size_and_reshare():
    target = share_out({"a": 100, "b": 1000, "c": 100, None: 800})
    # weights 3, 1, 2, 3 of 3000 words: a and c are capped at 200, b and NULL share 2600 by 1 to 3,
    # NULL is capped at 1600 and b takes the rest
    assert target == pytest.approx({"a": 200, "c": 200, None: 1600, "b": 1000})
    assert share_out({}) == {} and share_out({"a": 0}) == {"a": 0}


@given(st.lists(st.tuples(st.integers(1, 1000), st.floats(0, 1)), max_size=60), st.integers(0, 9))
@settings(max_examples=60, deadline=None)
def test_pivoting_keeps_the_total_and_leaves_one_fraction(rows, seed):
    sizes, parts = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows], float)
    out = pivot(sizes, parts, np.random.default_rng(seed).random(len(rows)))
    assert ((out > 0) & (out < 1)).sum() <= 1 and ((out >= 0) & (out <= 1)).all()
    assert (sizes * out).sum() == pytest.approx((sizes * parts).sum(), abs=1e-3)


def test_mixture_meets_targets_and_reruns_agree(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    rows = jobs.source_mixture(spark, d).collect()
    assert len(rows) == len(docs)
    taken, target = defaultdict(int), {}
    for r in rows:
        text = docs[r["doc_id"]]["text"]
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[docs[r["doc_id"]]["source"]] += r["taken"]
        target[docs[r["doc_id"]]["source"]] = r["target"]
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - target[s]) <= longest for s in target)
    assert sorted(rows) == sorted(jobs.source_mixture(spark, d).collect())


def test_mixture_of_odd_rows(spark):
    rows = ([(i % 7, None if i % 3 else "s", 10) for i in range(900)] + [(None, "s", 0), (1, "empty", 0)])
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    out = with_copies(docs).collect()
    assert len(out) == len(rows) and all(0 <= r["copies"] <= 2 for r in out)
    assert sum(r["copies"] * r["size"] for r in out) == pytest.approx(1.5 * 9000, abs=20)
    assert with_copies(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")


@given(st.text(st.one_of(st.sampled_from(" \n\t'sab1.é"), st.characters(exclude_categories=["Cs"])), max_size=60))
@settings(max_examples=300, deadline=None)
def test_ids_are_those_of_the_tokenizer(bpe, text):
    want = bpe.full.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == want


def test_a_special_token_in_a_text_counts_as_the_tokenizer_has_it(bpe):
    for text in ("a <|endoftext|> b", "x  y", "", " ", "end ", "a\n b  c's 12"):
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == bpe.full.encode(text, add_special_tokens=False).ids


def test_memory_of_encoding_does_not_grow_with_the_words_of_a_batch(bpe):
    texts = [f"text {i}" + " of many words" * 400 for i in range(1000)]
    want = [bpe.encode(t) for t in texts[::250]]
    tracemalloc.start()
    try:
        ids = bpe.encode_all(texts)
        kept, most = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ids[::250] == want and len(ids) == 1000
    assert most - kept < 20e6


def test_cutting():
    assert cut(5, 4) == [(0, 1), (1, 4)] and cut(8, 4) == [(0, 4), (4, 4)] and cut(3, 4) == [(0, 3)]


@given(st.lists(st.integers(1, 20), max_size=40))
@settings(max_examples=100, deadline=None)
def test_best_fit_and_its_bound(sizes):
    sizes = np.array(sizes, dtype=np.int64)
    bins, offsets, fill = best_fit_decreasing(sizes, 20)
    assert fewest_bins(sizes, 20) <= len(fill) and (fill <= 20).all()
    assert np.array_equal(np.bincount(bins, sizes, len(fill)), fill)
    assert -(-sizes.sum() // 20) <= fewest_bins(sizes, 20)


def test_bound_counts_large_items():
    assert fewest_bins(np.array([11, 11, 11]), 20) == 3
    assert fewest_bins(np.full(2048, 400), 1024) == 1024
    assert fewest_bins(np.full(2100, 300), 1024) == 700


@pytest.mark.parametrize("lengths", [[400], [500], [300], [350, 360, 650, 330], [341, 342, 300, 513, 511, 700, 320]])
def test_a_group_passes_on_few_pieces(lengths):
    sizes = np.random.default_rng(4).choice(lengths, 2048)
    rows = _pack_group(pd.DataFrame({"row": np.arange(2048), "length": sizes}), 1024)
    assert (~rows["kept"]).sum() <= 2048 / 16


def check_sequences(rows, most):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= most
    return len(sequences)


def test_packed_documents_hold_every_token_once(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = jobs.packed_sequences(spark, d).collect()
    used = check_sequences(rows, 1024)
    assert used <= 1.01 * sum(r["length"] for r in rows) / 1024 + 1
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
    docs = spark.read.parquet(f"{d}/documents.parquet").collect()
    assert set(by_doc) == {r["doc_id"] for r in docs}
    for doc in docs[::5]:
        ids = np.array(full.encode(doc["text"] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        pieces = sorted(by_doc[doc["doc_id"]], key=lambda r: r["piece"])
        assert [r["start"] for r in pieces] == [s for s, _ in cut(len(ids), 1024)]
        for r in pieces:
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())


def test_groups_exchange_what_leaves_gaps(spark):
    rng = random.Random(3)
    sizes = [rng.choice([341, 342, 300, 513, 511, 700, 320]) for _ in range(9000)]
    pieces = spark.createDataFrame([(i, n, "x") for i, n in enumerate(sizes)], "doc_id long, length long, offset string")
    rows = packed(pieces).collect()
    assert len(rows) == len(sizes)
    assert check_sequences(rows, 1024) <= 1.02 * len(best_fit_decreasing(np.array(sizes), 1024)[2])


def test_packing_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "b"), (4, "word " * 50_000), (5, "w" * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = packed(token_pieces(docs).drop("token_ids")).collect()
    assert sum(r["piece"] == 0 for r in out) == len(rows)
    check_sequences(out, 1024)
    assert packed(token_pieces(docs.limit(0))).count() == 0


CORES = "spark.sql.leafNodeDefaultParallelism"


def test_packing_keeps_every_piece_when_the_number_of_cores_changes(spark):
    sizes = [200 + i * 37 % 800 for i in range(6000)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long").repartition(9)
    placed = packed(pieces)
    spark.conf.set(CORES, "1")
    try:
        rows = placed.collect()
    finally:
        spark.conf.unset(CORES)
    assert sorted((r["doc_id"], r["length"]) for r in rows) == list(enumerate(sizes))
    check_sequences(rows, 1024)


def test_mixture_is_the_same_for_any_number_of_cores(spark):
    docs = [(i // 2, "ab"[i % 2], 5 + i * 31 % 90) for i in range(6000)]
    taken = []
    for cores in ("1", "4"):
        spark.conf.set(CORES, cores)
        try:
            rows = with_copies(spark.createDataFrame(docs, "doc_id long, source string, size long").repartition(int(cores) * 2))
            taken.append(sorted(tuple(r) for r in rows.collect()))
        finally:
            spark.conf.unset(CORES)
    assert taken[0] == taken[1]


def test_very_long_blanks(bpe):
    text = "a" + " " * 2_000_000 + "b"
    assert np.frombuffer(bpe.encode(text), "<u4").tolist() == bpe.full.encode(text, add_special_tokens=False).ids
