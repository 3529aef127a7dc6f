"""A training corpus from raw documents, in five stages.

Documents in no known language go, one document of each near-copy group stays,
secrets are blanked out, sources are mixed to their target weights, and what is
left is packed into token sequences.  Every stage but the last returns the
columns of ``documents``; each result is stored before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tessera.llm.language import learn_language, with_language
from tessera.llm.mixing import with_copies, word_count
from tessera.llm.near_copies import near_copies
from tessera.llm.packing import packed, token_pieces
from tessera.llm.secret_scan import BlobLedger, redacted, with_secrets
from tessera.llm.store import stored
from tessera.operators.layout import broadcast_if_small
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def beside_text(docs: DataFrame) -> DataFrame:
    """``text`` and all other columns in one, ``_other``, so that an operator's own columns can't replace them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_other"))


def restored(rows: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The ``columns`` of documents from :func:`beside_text`, with ``new`` values for some."""
    return rows.select(*[(new[c] if c in new else F.col(c) if c == "text" else F.col("_other")[c]).alias(c)
                         for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; the recognised language replaces the given one.

    All stay as they are where no document tells its language.
    """
    model = learn_language(docs)
    if not model.languages:
        return docs
    return restored(with_language(beside_text(docs), model).where("NOT rejected"), docs.columns, lang=F.col("lang_pred"))


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``_row`` that no two rows share.

    That is the id.  Where ids are missing or repeated, the rows are stored with a
    number of their own.
    """
    unclear = docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1")
    if docs.schema["doc_id"].dataType == LongType() and unclear.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "pipeline-rows")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once.

    Documents without an id come last.  Those without words are copies only of
    rows with their own id.
    """
    rows = numbered(docs)
    groups = near_copies(rows, key="_row").join(rows.select("_row", "doc_id"), "_row")
    wordless = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first")
    kept = stored(groups.groupBy(wordless.alias("id"), F.when(wordless.isNull(), F.col("component_id")).alias("group"))
                  .agg(first).select("first._row"), "pipeline-kept")
    return rows.join(broadcast_if_small(kept), "_row", "left_semi").select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets in its text blanked out."""
    found = with_secrets(beside_text(docs), BlobLedger(spark, fresh_dir(spark, "pipeline-ledger")))
    clean = found.withColumn("_clean", redacted(found["text"], found["secrets"]))
    n_chars = F.when(F.size("secrets") > 0, F.length("_clean").cast("long")).otherwise(F.col("_other")["n_chars"])
    return restored(clean, docs.columns, text=F.col("_clean"), n_chars=n_chars)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them: not at all, once or twice."""
    rows = numbered(docs)
    sizes = rows.select("_row", "source", word_count(F.col("text")).alias("size"))
    copies = stored(with_copies(sizes, key="_row").where("copies > 0").select(
        "_row", F.col("copies").alias("_copies")), "pipeline-copies")
    repeated = rows.join(broadcast_if_small(copies), "_row").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document's pieces and their checksum, with their sequence and place in it."""
    return packed(token_pieces(docs.select("doc_id", "text")))


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_each_group),
    ("secrets", without_secrets),
    ("source mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed corpus of the folder's ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
