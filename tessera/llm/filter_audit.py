"""How text filters interact: what each removes in every order in which they can be applied.

A filter that looks useful on its own may only remove what an earlier one has
removed already.  The audit shows this for all orders at once, together with
the good and the toxic documents that each step loses.

Texts are measured by a finite-state transducer over their UTF-8 bytes.  Its two
states tell whether the last byte belonged to a word.  One table gives what each
byte emits in each state: the start of a word, its end, a code point, a capital,
a symbol.  Every byte leads to one state from either, so the states of a whole
text are found by one lookup per byte, and the table is applied to all bytes at
once.  The spans of words go into a hash table that compares the words
themselves where hashes agree.

A document is then no more than the set of filters it fails.  Only the number of
documents per part and set is kept, so orders are compared on a few rows.

Defined results for odd rows: NULL texts and parts are empty; a NULL id comes
after all others, so such a document repeats any text that has an id; rows with
one id and text don't repeat each other; a document with several labels is good
or toxic if one of them says so; an empty table gives no rows.
"""

from __future__ import annotations

import math
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.llm.store import in_short_batches, stored

# Conditions under which a document fails, over the measures of its text.
FILTERS = {
    "A": "words < 200",
    "B": "100 * distinct_words < 50 * words",
    "C": "100 * capitals > 2 * code_points",
    "D": "symbols > 0",
    "E": "repeated",
}
MEASURES = ["words", "distinct_words", "capitals", "code_points", "symbols"]
WORD_START, WORD_END, CODE_POINT, CAPITAL, SYMBOL = 1, 2, 4, 8, 16


def _byte_table() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what each byte emits: first outside, then within a word."""
    byte = np.arange(256)
    within = ~np.isin(byte, [*b" \t\n\v\f\r"])
    always = (CODE_POINT * ((byte < 0x80) | (byte > 0xBF)) + CAPITAL * ((byte >= ord("A")) & (byte <= ord("Z")))
              + SYMBOL * np.isin(byte, [*b"#$%&*|"]))
    return within, np.concatenate([always + WORD_START * within, always + WORD_END * ~within]).astype(np.uint8)


WITHIN, EMITTED = _byte_table()
HOLDS = np.arange(32)[:, None] & np.array([WORD_START, CAPITAL, CODE_POINT, SYMBOL]) > 0


def measure(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, distinct words, capitals, code points and symbols of a UTF-8 text."""
    data = np.frombuffer(text + b" ", np.uint8)
    place = data.astype(np.int16)
    place[1:] += 256 * WITHIN[data[:-1]]
    emitted = EMITTED[place]
    words, capitals, code_points, symbols = (np.bincount(emitted, minlength=32) @ HOLDS).tolist()
    starts, ends = (np.flatnonzero(emitted & edge).tolist() for edge in (WORD_START, WORD_END))
    distinct = {text[a:b] for a, b in zip(starts, ends)}
    return words, len(distinct), capitals, code_points - 1, symbols


@F.pandas_udf(StructType([StructField(m, LongType()) for m in MEASURES]))
def measured(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure(t) for t in texts], columns=MEASURES)


def failed_filters(docs: DataFrame, filters: dict[str, str] = FILTERS, part: str = "source",
                   key: str = "doc_id") -> DataFrame:
    """``key, part, failed`` of each document: one bit per filter that it fails, the first filter lowest.

    ``repeated`` in a condition is true if a smaller id has the same text.  The
    smallest id is found per text, and documents meet it by text and id, so a
    text with many copies is never gathered in one task.
    """
    in_short_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                              F.unhex(F.sha2(text, 256)).alias("digest"), measured(text.cast("binary")).alias("m"))
                  .select("key", "part", "digest", "m.*"), "audit-measures")
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("key").alias("first"))
    met = rows.join(first, (F.col("digest") == F.col("same")) & F.col("key").eqNullSafe(F.col("first")), "left")
    met = met.withColumn("repeated", F.col("same").isNull())
    failed = sum((F.when(F.expr(condition), 1 << i).otherwise(0) for i, condition in enumerate(filters.values())),
                 F.lit(0))
    return met.select(F.col("key").alias(key), "part", failed.alias("failed"))


def _steps(names: list[str]) -> list[tuple[str, int, int, int]]:
    """Every order, step, the filter applied there and the set of those before it, as bits."""
    bit = {name: 1 << i for i, name in enumerate(names)}
    return [("".join(order), i + 1, bit[name], sum(bit[b] for b in order[:i]))
            for order in permutations(names) for i, name in enumerate(order)]


def interactions(failed: DataFrame, labels: DataFrame, names: str = "".join(FILTERS), key: str = "doc_id") -> DataFrame:
    """What each step of each order of filters does to the documents of a part.

    ``failed`` is the result of :func:`failed_filters`; ``labels`` has
    ``key, quality, toxic``.  ``shapley`` adds up what the step's filter removes
    in all orders: a document that fails ``k`` filters is removed by each of
    them in one of ``k`` orders.
    """
    known = labels.groupBy(F.col(key).alias("label_key")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sets = failed.join(known, F.col(key) == F.col("label_key"), "left").groupBy("part", "failed").agg(
        F.count("*").alias("docs"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))

    bits = [1 << i for i in range(len(names))]
    turns = [(b, sum(e)) for b in bits for n in range(len(bits)) for e in combinations([x for x in bits if x != b], n)]
    turn = F.explode(F.array(*[F.struct(F.lit(b).alias("own"), F.lit(e).alias("earlier")) for b, e in turns]))
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0
    total = lambda condition, what="docs": F.sum(F.when(condition, F.col(what)).otherwise(0))
    share = F.expr(f"docs * ({math.factorial(len(bits))} div bit_count(failed))")
    done = sets.withColumn("turn", turn).select("*", "turn.*").groupBy("part", "own", "earlier").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"), total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"), total(fails & ~gone, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley"))
    steps = failed.sparkSession.createDataFrame(
        _steps(list(names)), "filter_order string, step int, own int, earlier int")
    return done.join(F.broadcast(steps), ["own", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        "shapley")
