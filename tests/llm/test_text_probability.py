import math
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tessera.llm.text_probability import Automaton, Mixture, Pairs, best_trust, packed, text_probabilities

# made-up texts: copies, NULLs, an empty text, capitals and words that only held-out texts have
DOCS = [(i, " ".join(f"w{(i * j) % 11}" for j in range(i % 9 + 1))) for i in range(60)]
DOCS += [(60, None), (61, ""), (62, "W1 W2\tw3\x0bnew É é"), (63, "new new"), (None, "w1 w2"), (1, DOCS[1][1])]


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""]


def brute_force(docs, learns):
    """Scores from plain counts of words and pairs."""
    words, pairs = Counter(), Counter()
    for key, text in docs:
        if learns(key):
            words.update(tokens(text))
            pairs.update(zip(["", *tokens(text)], tokens(text)))
    n, v = sum(words.values()), len(words)
    ratios = Counter()
    for (a, b), c in pairs.items():
        if words[a] > 1:
            left = (words[b] - 1 + 0.1) / (n - 1 + 0.1 * (v + 1))
            better = (c - 1) / (words[a] - 1) / left
            ratios[int(math.log2(words[a])), round(4 * math.log2(better)) if c > 1 else -10_000] += c
    trust = best_trust([(*k, c) for k, c in ratios.items()])
    out = []
    for key, text in docs:
        base = score = 0.0
        for a, b in zip(["", *tokens(text)], tokens(text)):
            plain = (words[b] + 0.1) / (n + 0.1 * (v + 1))
            share = trust[int(math.log2(words[a]))] if words[a] else 0.0
            base += math.log10(plain)
            score += math.log10((share * pairs[a, b] / words[a] if words[a] else 0.0) + (1 - share) * plain)
        known = sum(words[t] > 0 for t in tokens(text))
        out.append((str(key), len(tokens(text)), known, n, round(base, 6), round(score, 6)))
    return sorted(out)


@pytest.mark.parametrize("sizes", [{}, {"block_words": 20, "range_words": 30}])
def test_scores_equal_brute_force_for_any_size_of_tasks(spark, sizes):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").selectExpr("*", "'x' AS score", "0 AS key").repartition(3)
    got = text_probabilities(docs, F.col("doc_id") % 5 != 2, **sizes)
    assert dict(got.dtypes)["doc_id"] == "bigint"
    rows = sorted((str(r[0]), *r[1:4], round(r[4], 6), round(r[5], 6)) for r in got.collect())
    assert rows == brute_force(DOCS, lambda key: key is not None and key % 5 != 2)


def test_no_documents_and_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    assert text_probabilities(docs.limit(0), F.lit(True)).count() == 0
    assert {(r["n_known"], r["train_tokens"], r["score"]) for r in text_probabilities(docs, F.lit(False)).collect()} == {
        (0, 0, 0.0)}


def test_probabilities_after_every_word_add_up_to_one():
    words = np.array([1, 2, 1, 3, 0, 2, 2, 1, 0], "<i4")
    hashes = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(4)], "<u8")
    pairs = Pairs(SimpleNamespace(words=packed(words), hashes=hashes.tobytes(), learn=[True, True],
                                  lengths=[5, 4]))
    counts = np.bincount(words)
    mixture = Mixture(len(words), 4, np.full(64, 0.4))
    automaton = Automaton.of(pairs, counts, pairs.counts, mixture)
    for state in range(4):
        known = sum(10 ** automaton.arcs.get(state * 4 + w, automaton.failure[state] + automaton.start[w])
                    for w in range(4))
        assert known + 10 ** automaton.failure[state] * mixture.plain(np.array(0)) == pytest.approx(1)
