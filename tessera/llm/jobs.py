"""The corpus operators applied to the stored tables of a folder.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (chat, filter_audit, impact_search, language, learning, mixing, near_copies, neighbours, packing,
                         quality, resampling, secret_scan, text_probability, url_filter)
from tessera.session import fresh_dir
from tessera.sources.tables import read_table


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; learns only from documents outside the held-out third."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    held_out = learning.fold("doc_id", 3) == 1
    model = quality.learn_quality(docs, labels.where(~held_out))
    return quality.with_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; learns only from documents outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = learning.fold("doc_id", 4) == 2
    model = language.learn_language(docs.where(~held_out))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = mixing.with_copies(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and loss text of every conversation, read back from its training text."""
    found = chat.read_back(chat.formatted_turns(turns))
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product, for every 50th vector."""
    return impact_search.exact_top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document stands in the packed training sequences."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return packing.packed(packing.token_pieces(docs, keep_ids=False)).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles overlap by 90% or more."""
    return near_copies.near_copies(read_table(spark, tables_dir, "documents"), n=3, percent=90)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judged(read_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every 20th vector."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    ledger = secret_scan.BlobLedger(spark, fresh_dir(spark, "secret-ledger"))
    found = secret_scan.with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ledger)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["place"] < len(secret_scan.BASE_RULES))
    return found.select("doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in secret_scan.BASE_RULES],
                        F.sha2(secret_scan.span_text(base), 256).alias("base_sha256"),
                        secret_scan.span_text(F.col("secrets")).alias("spans"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove per source, at each step of every order of them."""
    failed = filter_audit.failed_filters(read_table(spark, tables_dir, "documents"))
    return filter_audit.interactions(failed, read_table(spark, tables_dir, "labels"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; learns only from documents outside the held-out tenth."""
    held_out = F.coalesce(learning.fold("doc_id", 10) == 0, F.lit(False))
    scored = text_probability.text_probabilities(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of all documents, drawn towards the texts of ``benchmark``."""
    return resampling.resampled(*(read_table(spark, tables_dir, t) for t in ("documents", "benchmark")))
