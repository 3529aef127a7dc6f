import hashlib
import math
import re
import zlib

import pytest

from tessera.llm.resampling import resampled


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def brute_force(docs, target, percent, least):
    corpus, wanted = ([b for _, text in rows for b in features(text)[1]] for rows in (docs, target))
    gain = {}
    for b in set(corpus):
        ratio = (wanted.count(b) + 1) * (len(corpus) + 10_000) / ((corpus.count(b) + 1) * (len(wanted) + 10_000))
        gain[b] = math.floor(1000 * math.log(ratio))
    out = []
    for key, text in docs:
        n_words, found = features(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        out.append([key, len(found), weight, weight + noise, n_words >= least])
    long = sorted((r for r in out if r[4]), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = {id(r): i + 1 for i, r in enumerate(long[:percent * len(long) // 100])}
    return sorted((tuple(r[:4]) + (drawn.get(id(r)),) for r in out), key=str)


@pytest.mark.parametrize("percent,least", [(25, 5), (100, 0)])
def test_draw_equals_brute_force(spark, percent, least):
    # made-up texts with ties, NULLs, an empty text, digits, control characters and other scripts
    docs = [(i, " ".join(f"w{i * j % 7}" for j in range(i))) for i in range(40)]
    docs += [(40, None), (41, ""), (42, "Été 漢字 I18N-x\x00y\x7fz Straße ÀÉ İ"), (None, "a b c d e f g h"), (43, "!!! ...")]
    target = [(1, "w1 w2 w3 w1 W2"), (2, None), (3, "漢字 i18n")]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS rank", "0 AS n_words", "0 AS key")
    t = spark.createDataFrame(target, "item_id long, text string")
    got = resampled(d, t, percent=percent, least_words=least)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, target, percent, least)
    assert resampled(d.limit(0), t).count() == 0
