import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline


def test_stages_keep_the_columns_and_pack_what_is_left(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, d), "test-stage")
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] * 0.98 <= counts[1] and counts[2] < counts[1] and counts[3] == counts[2]
    assert docs.where("text RLIKE '[0-9a-f]{16}'").count() == 0
    packed = corpus_pipeline.packed_sequences(spark, docs, d)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_documents_pass_all_stages(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    assert out.count() > 0 and out.where("offset + length > 1024").count() == 0


def test_the_packed_corpus_holds_the_tokens_of_every_text(spark):
    full = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {1: "a few words", 2: "many words " * 900, 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = corpus_pipeline.packed_sequences(spark, docs, "").orderBy("doc_id", "start").collect()
    for doc, text in texts.items():
        pieces = [bytes(r["token_ids"]) for r in rows if r["doc_id"] == doc]
        want = full.encode(text, add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(pieces), "<u4").tolist() == want
    assert all(len(r["token_ids"]) == 4 * r["length"] and zlib.crc32(r["token_ids"]) == r["ids_crc32"] for r in rows)


def test_documents_with_repeated_or_missing_ids_stay_once(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(5, text(1)), (5, text(1)), (7, text(1)), (None, text(1)), (None, text(2)), (None, text(3)), (8, text(4)),
            (9, ""), (9, ""), (10, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = [tuple(r) for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()]
    want = [(5, text(1)), (None, text(2)), (None, text(3)), (8, text(4)), (9, ""), (10, None)]
    assert sorted(out, key=str) == sorted(want, key=str)


def test_the_mixture_meets_its_target_with_repeated_or_missing_ids(spark):
    docs = spark.createDataFrame([(None if i % 2 else 1, "s", "ten words " * 5) for i in range(60)],
                                 "doc_id long, source string, text string")
    out = corpus_pipeline.mixed_sources(spark, docs, "")
    assert out.count() == 90 and 30 <= out.where("doc_id IS NULL").count() <= 60


def test_empty_tables_and_columns_named_like_results(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    names = ["score", "lang_pred", "rejected", "secrets", "copies", "_blob", "size"]
    more = docs.selectExpr("*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    empty = more.limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        more = corpus_pipeline.stored(stage(spark, more, ""), "test-named")
        empty = corpus_pipeline.stored(stage(spark, empty, ""), "test-empty")
        assert more.columns == empty.columns and empty.count() == 0
        assert more.where(" OR ".join(f"`{n}` <> concat('{n}', doc_id)" for n in names)).count() == 0 < more.count()
    assert corpus_pipeline.packed_sequences(spark, empty, "").count() == 0
