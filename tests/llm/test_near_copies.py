import os
import random
import re

import numpy as np
import pytest

from tessera.llm import near_copies as operator
from tessera.llm.near_copies import composite_tokens, links_between, near_copies, ngram_set


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def brute_force(docs, n, percent):
    """Set sizes and smallest reachable id, comparing every pair of documents."""
    sets = {}
    for i, text in docs:
        w = words(text)
        sets[i] = {tuple(w[j:j + n]) for j in range(max(1, len(w) - n + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    lo, hi = sorted((root(a), root(b)))
                    parent[hi] = lo
    return {i: (len(sets[i]), root(i)) for i in ids}


def family(rng, vocabulary, copies, length, edits):
    """Made-up documents: edited copies of one text, each with up to ``edits`` changed words."""
    base = rng.choices(vocabulary, k=length)
    for _ in range(copies):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(length)] = rng.choice(vocabulary)
        if rng.random() < 0.3:
            text = text[:-rng.randint(1, max(1, length // 12))]
        yield " ".join(text)


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, n, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for length, edits in ((3, 1), (6, 1), (9, 1), (14, 1), (25, 2), (40, 2), (80, 4), (300, 12)):
        for _ in range(3):
            texts += family(rng, vocabulary, 12, length, edits)
    texts += [None, "", " \n", "Ab", "aB ab", "ab", "É a", "é a"] + texts[:20]
    docs = list(enumerate(texts))
    rng.shuffle(docs)
    got = near_copies(spark.createDataFrame(docs, "doc_id long, text string"), n, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_force(docs, n, percent)
    assert len(got) == len(docs)


def test_common_passages_do_not_hide_links(spark):
    """Different documents with one long passage in common, and near copies among them."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = " ".join(rng.choices(vocabulary, k=40))
    texts = [f"{passage} {t}" for _ in range(60) for t in family(rng, vocabulary, rng.choice((1, 3)), 80, 6)]
    docs = list(enumerate(texts))
    got = near_copies(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_force(docs, 5, 80)


def test_families_of_many_groups(spark, monkeypatch):
    """Groups of a few documents each: families and their outsiders meet across groups."""
    monkeypatch.setattr(operator, "GROUP_TOKENS", 150)
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [t for edits in (2, 6, 9) for t in family(rng, vocabulary, 70, 50, edits)]
    docs = list(enumerate(texts))
    got = near_copies(spark.createDataFrame(docs, "doc_id long, text string"), 3, 80).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_force(docs, 3, 80)


def test_components_of_stored_documents(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    docs = [(r["doc_id"], r["text"]) for r in table.collect()]
    got = near_copies(table, 3, 90).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == brute_force(docs, 3, 90)


def shared_first(tokens, spare):
    """All but the last ``spare`` tokens in the order of their values."""
    return sorted(tokens)[:max(0, len(tokens) - spare)]


@pytest.mark.parametrize("percent", [80, 90])
def test_linked_sets_share_more_composite_tokens_than_they_may_leave_out(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(2, 40), 100, 1000] * 6:
        pool = np.unique(rng.integers(0, 1 << 63, size * 2).astype(np.uint64) * np.uint64(2))
        a = set(pool[:size].tolist())
        b, spare = set(a), pool[size:].tolist()
        while spare:
            nxt = set(b)
            nxt.remove(next(iter(nxt & a)))
            if len(a) % 2:
                nxt.add(spare.pop())
            else:
                spare.pop()
            if 100 * len(a & nxt) < percent * len(a | nxt):
                break
            b = nxt
        kept = [{t for spare, tokens in composite_tokens(np.array(sorted(s), dtype=np.uint64), percent)
                 for t in shared_first(tokens.tolist(), spare)} for s in (a, b)]
        assert a == b or kept[0] & kept[1], (size, len(b))


def test_only_joining_links_are_returned():
    same = [np.arange(10, dtype=np.uint64)] * 30
    assert len(links_between(same, None, 80)) == 29
    assert len(links_between(same[:10], same[10:], 80)) == 29


def test_words_are_lower_cased_in_ascii_only():
    assert np.array_equal(ngram_set("A b C".encode(), 3), ngram_set(b"a\tB\nc", 3))
    assert not np.array_equal(ngram_set("É b c".encode(), 3), ngram_set("é b c".encode(), 3))


def test_odd_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d"), (5, "a b c d"), (2, "a b c d"), (7, "x" * 200_000)],
                                 "doc_id long, text string")
    assert sorted(map(tuple, near_copies(docs.selectExpr("*", "1 AS component_id"), 3, 90).collect())) == [
        (2, 2, 2), (5, 2, 2), (5, 2, 2), (7, 1, 7)]
    assert near_copies(docs.limit(0)).count() == 0


def test_tree_roots_follow_chains_of_any_length(spark):
    parents = [(i, i - 1) for i in range(1, 20)] + [(31, 30), (32, 30)]
    got = operator.tree_roots(spark.createDataFrame(parents, "id long, parent long")).collect()
    assert sorted(map(tuple, got)) == [(i, 0) for i in range(20)] + [(i, 30) for i in (30, 31, 32)]
    none = spark.createDataFrame([], "id long, parent long")
    assert operator.tree_roots(none).count() == 0


def test_runs_are_neighbours_of_bounded_size(spark):
    rows = [(i % 7, i, i % 5) for i in range(300)]
    got = operator.in_runs(spark.createDataFrame(rows, "owner long, id long, n long"), ["owner", "id"], 20).collect()
    ordered = [r["run"] for r in sorted(got, key=lambda r: (r["owner"], r["id"]))]
    assert len(got) == 300 and ordered == sorted(ordered)
    assert max(sum(r["n"] for r in got if r["run"] == run) for run in set(ordered)) <= 20 + 4
