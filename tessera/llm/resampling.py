r"""Importance resampling towards a target text collection.

Documents are drawn with a probability that follows how much more likely their
words are in the target collection than in the corpus (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023).  Features are
runs of consecutive words, hashed into a fixed number of buckets.

A table of 256 bytes lower-cases A-Z and turns every other ASCII character but
digits into a space, so that splitting the translated bytes gives the words; a
UTF-8 text needs no decoding.  The CRC-32 of a longer run continues from the
one of the run before its last word.  Each task counts its buckets, and only
these counts are added up, so what is gathered has at most one row per bucket.

The draw is without replacement: every document gets its log weight plus Gumbel
noise from a hash of its id, and the highest sums are taken.  Reruns agree.

Defined results for odd rows: NULL texts have no words; a document without
features weighs 0; a NULL id counts as an empty one and comes after all others
in ties; repeated rows are separate documents; an empty table gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import in_short_batches, stored
from tessera.operators.layout import with_global_rank

WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(128, 256)}
LOWER_OR_SPACE = bytes(b if b in WORD_BYTES else b + 32 if b in range(65, 91) else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER_OR_SPACE).split()


def run_checksums(words: list[bytes], longest: int) -> Iterator[list[int]]:
    """For each length up to ``longest``, the CRC-32 of all runs of so many words joined by a space."""
    following, runs = [b" " + w for w in words], list(map(crc32, words))
    for length in range(1, longest + 1):
        yield runs
        runs = list(map(crc32, following[length:], runs))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> dict[int, int]:
    """How many features of the whole column ``text`` fall into each bucket."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                for runs in run_checksums(words_of(text), longest):
                    found.update([r % buckets for r in runs])
        yield pd.DataFrame({"bucket": list(found.keys()), "n": list(found.values())}, dtype="int64")
    counted = texts.select(_utf8("text")).mapInPandas(count, "bucket long, n long")
    return {r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def _utf8(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text")


def bucket_gains(corpus: dict[int, int], target: dict[int, int], buckets: int) -> list[int]:
    """Per bucket, 1000 times the log of its share in the target over its share in the corpus.

    Every bucket counts one more than it has, so that none is empty.
    """
    all_corpus, all_target = sum(corpus.values()) + buckets, sum(target.values()) + buckets
    return [math.floor(1000 * math.log((target.get(b, 0) + 1) * all_corpus / ((corpus.get(b, 0) + 1) * all_target)))
            for b in range(buckets)]


def with_weight(docs: DataFrame, gains: list[int], longest: int, key: str = "doc_id") -> DataFrame:
    """``key, n_words, n_features, weight`` of each document: the floored mean gain of its features."""
    buckets = len(gains)

    @F.pandas_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words, n, gain = words_of(text), 0, 0
            for runs in run_checksums(words, longest):
                n += len(runs)
                gain += sum([gains[r % buckets] for r in runs])
            out.append((len(words), n, gain // n if n else 0))
        return pd.DataFrame(out, columns=["n_words", "n_features", "weight"])
    return docs.select(F.col(key).alias("key"), weigh(_utf8("text")).alias("w")).select("key", "w.*")


def gumbel(key: Column, seed: int) -> Column:
    """1000 times standard Gumbel noise, floored, from a hash of ``seed`` and ``key``."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share)))


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
              buckets: int = 10_000, seed: int = 7, key: str = "doc_id") -> DataFrame:
    """``key, n_features, weight, score, rank`` of every document; ``rank`` is NULL where it isn't drawn.

    Draws ``percent`` of the documents with at least ``least_words`` words
    towards the texts of ``target``, ranked from 1.  ``bucket_counts`` of both
    sides and the number of these documents are all that reaches the driver.
    """
    in_short_batches(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest), buckets)
    weighed = stored(with_weight(docs, gains, longest, key), "resampling-weights")
    scored = weighed.select("key", "n_features", "weight", (F.col("weight") + gumbel(F.col("key"), seed)).alias("score"),
                            (F.col("n_words") >= least_words).alias("long_enough"))
    drawn = percent * scored.where("long_enough").count() // 100
    ranked = with_global_rank(scored, [F.desc("long_enough"), F.desc("score"), F.asc_nulls_last("key")])
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
