import os
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import jobs
from tessera.llm.language import fit_language, learn_language, subwords, with_language
from tessera.llm.learning import fold
from tessera.llm.quality import fit_quality, learn_quality, with_quality, word_shape, words_of

# made up for the tests
GOOD = ["the house stands on a hill", "rain fell over the quiet town", "we walked home along the river"]
BAD = ["BUY!! NOW!! CHEAP!! PILLS!!", "win*** cash### fast$$$ now&&&", "the the the the the the the the"]


def test_word_shapes():
    assert [word_shape(w) for w in ("word", "Word", "WORD", "A", "word***", "12,5", "don't")] == [
        "a", "Aa", "AA", "Aa", "a*", "0,0", "a'a"]


def test_quality_of_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scored = jobs.quality_scores(spark, d)
    labels = spark.read.parquet(f"{d}/labels.parquet")
    held = scored.where("held_out").join(labels, "doc_id")
    assert held.where("predicted = quality").count() / held.count() > 0.93
    assert scored.count() == spark.read.parquet(f"{d}/documents.parquet").count()
    assert scored.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_quality_of_odd_rows(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(kind, k=4)) for kind in (GOOD, BAD) for _ in range(60)]
    model = fit_quality(texts, [1] * 60 + [0] * 60)
    rows = [(1, GOOD[0], "x"), (1, GOOD[0], "x"), (2, None, None), (3, "", "y"), (None, BAD[0], "z"),
            (4, "word " * 300_000, "long"), (5, "w" * 500_000, "one word")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    out = with_quality(docs, model).collect()
    assert len(out) == len(rows) and all(0 <= r["score"] <= 1 for r in out)
    by_id = {r["doc_id"]: r["score"] for r in out}
    assert by_id[2] == by_id[3] and by_id[1] > 0.5 > by_id[None]
    assert with_quality(docs.limit(0), model).count() == 0


def test_quality_needs_both_labels():
    with pytest.raises(ValueError):
        fit_quality(GOOD, [1, 1, 1])


def test_language_of_held_out_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    found = jobs.language_predictions(spark, d)
    docs = spark.read.parquet(f"{d}/documents.parquet")
    held = found.where("held_out").join(docs, "doc_id")
    assert held.where("lang = lang_pred").count() / held.count() > 0.97
    assert found.where("rejected").count() / found.count() < 0.02


def test_language_of_odd_rows(spark):
    english, german = ["the cat and the dog were here"] * 20, ["der hund und die katze waren hier"] * 20
    model = fit_language(english + german, ["en"] * 20 + ["de"] * 20)
    rows = [(1, "the dog and the cat"), (2, None), (3, ""), (4, "12 34 !!"), (5, "die katze und der hund"),
            (5, "die katze und der hund"), (6, "²½"), (7, "the and " * 200_000), (None, "der")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred", F.lit("old"))
    out = with_language(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in out] == ["de", "en", "und", "und", "und", "de", "de", "und", "en"]
    assert all((r["lang_pred"] == "und") <= r["rejected"] for r in out)
    assert with_language(docs.limit(0), model).count() == 0


def test_a_filter_on_the_result_scores_no_text_twice(spark, tmp_path):
    model = fit_language(["the cat and the dog"] * 20 + ["der hund und die katze"] * 20, ["en"] * 20 + ["de"] * 20)
    model.threshold = 0.5
    docs = spark.createDataFrame([(1, "the cat and the dog"), (2, "12"), (3, "der hund und die katze")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/docs")
    kept = with_language(spark.read.parquet(f"{tmp_path}/docs"), model).where("NOT rejected").select("doc_id", "lang_pred")
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {tuple(r) for r in kept.collect()} == {(1, "en"), (3, "de")}


def test_folds_follow_the_checksum_of_the_key_as_text(spark):
    import zlib
    rows = spark.range(50).select("id", fold("id", 4).alias("fold")).collect()
    assert all(r["fold"] == zlib.crc32(str(r["id"]).encode()) % 4 for r in rows)


def test_quality_reads_long_words_to_their_end():
    rng = random.Random(1)
    texts = [" ".join(rng.choices(kind, k=4)) for kind in (GOOD, BAD) for _ in range(60)]
    model = fit_quality(texts, [1] * 60 + [0] * 60)
    start = "aquietriverranalong" * 300
    plain, spoiled = model.scores([start * 2, start + "WIN***CASH$$$" * 400])
    assert plain != spoiled
    assert "".join(words_of("ab " + start)) == "ab" + start


@pytest.mark.parametrize("size", [1, 2, 5, 40, 10_000])
def test_language_counts_every_run_for_any_slice_size(size):
    text = "Ein Hund, zwei Katzen; été 12 漢字 " * 9
    assert (subwords(text, 512, size) == subwords(text, 512)).all()


def test_learning_from_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (3, "12", "en")], "doc_id long, text string, lang string")
    found = with_language(docs, learn_language(docs)).collect()
    assert {(r["lang_pred"], r["score"], r["rejected"]) for r in found} == {("und", 0.0, True)}
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id long, quality int")
    assert [r["score"] for r in with_quality(docs, learn_quality(docs, labels)).collect()] == [1.0] * 3
    assert [r["score"] for r in with_quality(docs, learn_quality(docs, labels.limit(0))).collect()] == [0.5] * 3
