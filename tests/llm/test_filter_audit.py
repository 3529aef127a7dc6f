import re
from itertools import permutations

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.filter_audit import failed_filters, interactions, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measure(text):
    words = WORD.findall(text)
    return (len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(text), len(re.findall(r"[#$%&*|]", text)))


@given(st.text(st.sampled_from("aB Z\t\n\x0b\x1f#$|é漢😀\x85 ")))
@settings(max_examples=300, deadline=None)
def test_one_pass_measures_like_regular_expressions(text):
    assert measure(text.encode()) == plain_measure(text)


def brute_force(docs, labels):
    """Every order applied document by document."""
    first = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    failing = []
    for key, text, source in docs:
        text = text or ""
        words, distinct, capitals, points, symbols = plain_measure(text)
        repeated = text in first and (key is None or key > first[text])
        fails = {name for name, bad in zip("ABCDE", (
            words < 200, 100 * distinct < 50 * words, 100 * capitals > 2 * points, symbols > 0, repeated)) if bad}
        good, toxic = (any(row[0] == key is not None and row[i] == 1 for row in labels) for i in (1, 2))
        failing.append((source or "", fails, good, toxic))
    out, removals = {}, {}
    for part in {f[0] for f in failing}:
        rows = [f for f in failing if f[0] == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f[1] for f in rows) - len(gone),
                    sum(f[1] == {name} for f in rows), sum(f[2] for f in gone), sum(f[3] for f in gone)]
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_applying_every_order(spark):
    # made-up texts: copies, capitals, symbols, NULLs, an empty text, a repeated row
    long = " ".join(f"w{i}" for i in range(230))
    docs = [(1, long, "a"), (2, long, "a"), (3, long, None), (4, long + " $", "a"), (5, "w " * 300, "b"),
            (6, "SHOUT " * 210, "b"), (7, None, "b"), (8, "", "b"), (None, long, ""), (None, "only here", None),
            (9, long.upper(), "a"), (10, "short # one", "a"), (10, "short # one", "a"), (11, "é 漢 " * 250, "c")]
    labels = [(1, 1, 0), (2, 1, None), (4, None, 1), (5, 1, 1), (6, 0, 1), (6, 1, 0), (99, 1, 1), (None, 1, 1)]
    d = spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS words", "2 AS key")
    lab = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    rows = interactions(failed_filters(d), lab).collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(rows) == 4 * 600 and got == brute_force(docs, labels)
    assert interactions(failed_filters(d.limit(0)), lab).count() == 0
