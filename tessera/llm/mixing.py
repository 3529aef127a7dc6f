"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target share of all words.  Its documents are then due
``target / size`` copies each, which is rarely a whole number.  The pivotal
method (Deville and Tille, 1998) rounds these numbers together: of two
documents with fractional copies, words move from one to the other, in a
random direction that keeps both expectations, until one of them is whole.  The
total never changes, so a source misses its target by less than one document.

The rounding runs as a reduction tree: small groups of documents are rounded in
parallel, each leaves at most one fractional document, and these meet in the
next level until one per source is left.

Defined results for odd rows: documents without words and those of a source
without words are taken zero times; NULL is a source of its own, after all
others; repeated rows are separate documents.  Random choices come from a hash
of the key and size, so reruns agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.operators.layout import with_global_rank

GROUP = 256


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: tuple[float, ...] = (3, 1, 2), volume: float = 1.5,
              most_repeats: float = 2.0) -> dict:
    """Target of each source: ``volume`` times all sizes, by weight.

    Weights repeat over the sources in code point order, NULL last.  A target
    stops at ``most_repeats`` times its source's size; what is over goes to the
    other sources by weight, again until no target is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, out = volume * sum(sizes.values()), list(order), {}
    while open_:
        total = sum(weight[s] for s in open_)
        full = [s for s in open_ if left * weight[s] / total > most_repeats * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in open_}
        out |= {s: most_repeats * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def pivot(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round the fractions ``parts`` to 0 or 1, keeping ``sum(sizes * parts)``.

    At most one entry stays fractional.
    """
    out, open_ = parts.astype(np.float64).copy(), -1
    for i in range(len(out)):
        if not 0 < out[i] < 1:
            continue
        if open_ < 0:
            open_ = i
            continue
        a, b = open_, i
        up = min((1 - out[a]) * sizes[a], out[b] * sizes[b])
        down = min(out[a] * sizes[a], (1 - out[b]) * sizes[b])
        moved = up if draws[i] * (up + down) < down else -down
        out[a] += moved / sizes[a]
        out[b] -= moved / sizes[b]
        for k in (a, b):
            if min(out[k], 1 - out[k]) < 1e-9:
                out[k] = round(out[k])
        open_ = next((k for k in (a, b) if 0 < out[k] < 1), -1)
    return out


def _round_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["draw", "row"])
    rows["part"] = pivot(rows["size"].to_numpy(), rows["part"].to_numpy(), rows["draw"].to_numpy())
    return rows


def with_copies(docs: DataFrame, source: str = "source", size: str = "size",
                key: str = "doc_id", **targets) -> DataFrame:
    """``key, size, source_size, target, copies`` for each row of ``docs``.

    ``targets`` are the options of :func:`share_out`.  One row per source
    reaches the driver; documents only meet in groups of about ``GROUP``.
    """
    spark = docs.sparkSession
    # Numbered by content, so that groups don't depend on how the rows are stored.
    rows = with_global_rank(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.col(size).alias("size")),
                            [F.col(c).asc() for c in ("source", "key", "size")], "row")
    sources = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    target = share_out({r["source"]: r["size"] for r in sources}, **targets)
    # An Arrow table, because Spark starts Python workers on executors to read rows of a list.
    plan = spark.createDataFrame(pa.Table.from_pylist(
        [{"place": i, "source": r["source"], "source_size": r["size"], "target": float(target[r["source"]]), "n": r["n"]}
         for i, r in enumerate(sorted(sources, key=lambda r: (r["source"] is None, r["source"] or "")))],
        pa.schema({"place": pa.int32(), "source": pa.string(), "source_size": pa.int64(), "target": pa.float64(),
                   "n": pa.int64()})))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = (rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"]))
             .select("key", "row", "size", "place", "source_size", "target", "n",
                     F.when(F.col("size") > 0, F.floor(due)).otherwise(0).alias("whole"),
                     F.when(F.col("size") > 0, due - F.floor(due)).otherwise(0.0).alias("part"),
                     (F.pmod(F.xxhash64("key", "size", F.lit(17)), F.lit(1 << 40)) / (1 << 40)).alias("draw")))
    fraction = (F.col("part") > 0) & (F.col("part") < 1)
    done = level.where(~fraction)
    level, most = level.where(fraction), max([r["n"] for r in sources], default=0)
    depth = 0
    while True:
        depth += 1
        width = GROUP ** depth
        groups = F.ceil(F.col("n") / width)
        level = level.withColumn("part_of", F.pmod(F.xxhash64("row", F.lit(depth)), groups))
        level = stored(level.groupBy("place", "part_of").applyInPandas(_round_group, level.schema),
                       "mix-level").drop("part_of")
        if width >= most:
            break
        done = done.unionByName(level.where(~fraction))
        level = level.where(fraction)
    last = level.withColumn("part", F.when(fraction, (F.col("draw") < F.col("part")).cast("double"))
                            .otherwise(F.col("part")))
    return done.unionByName(last).select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("whole") + F.round("part")).cast("int").alias("copies"))
