"""The communities most like those of an author, by the commenters that communities share.

The likeness of all communities to each other is a square table.  It is cut into
strips of columns that fit one task: a strip is counted from the authors with a
community in it, and each block of authors then adds up its rows of the strip.
Strips travel packed, so neither pairs of communities nor scores become rows;
only candidates that beat an author's best so far leave a task.

Every group of strips meets all authors, and every block of authors all strips.
The sizes of both decide how many groups and blocks there are, so that what is
copied stays small.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.layout import with_global_rank
from tessera.session import materialized

# Most authors of one block, and most groups of strips that a block meets.
BLOCK_ROWS = 1 << 18
GROUPS = 16
# What a taste weighs that is sent to a group of strips, with the candidates that come back.
TASTE_BYTES = 128


def numbered(members: DataFrame) -> DataFrame:
    """``(subreddit_id, size, place)``: commenters of each community, and its place from 0 in the order of ids."""
    sizes = members.groupBy("subreddit_id").agg(F.count("*").alias("size"))
    return materialized(with_global_rank(sizes, [F.col("subreddit_id")], "place").withColumn("place", F.expr("int(place - 1)")))


def groups_and_blocks(communities: int, tastes: int) -> tuple[int, int]:
    """Groups of strips and blocks of tastes that copy little, for as many tasks as the tastes need."""
    tasks = GROUPS * max(1, math.ceil(tastes / BLOCK_ROWS))
    even = math.sqrt(tasks * communities ** 2 / (TASTE_BYTES * max(tastes, 1)))
    groups = max(1, min(round(even), GROUPS))
    return groups, math.ceil(tasks / groups)


def add_shared(table: np.ndarray, places: list[np.ndarray], n: list[int], first: int) -> None:
    """Add the authors that each community shares with each of the strip's, which begins with community ``first``."""
    for own, count in zip(places, n):
        lo, hi = np.searchsorted(own, (first, first + table.shape[1]))
        table[own[:, None], own[lo:hi] - first] += count


def packed(table: np.ndarray) -> bytes:
    return zlib.compress(table.astype(np.min_scalar_type(table.max())).tobytes(), 1)


def unpacked(data: bytes, shape: tuple[int, int]) -> np.ndarray:
    raw = zlib.decompress(data)
    return np.frombuffer(raw, f"u{len(raw) // math.prod(shape)}").reshape(shape)


def likeness(shared: np.ndarray, sizes: np.ndarray, first: int) -> np.ndarray:
    """Millionths of the commenters of either community that both share, rounded down."""
    columns = np.zeros(shared.shape[1], np.int64)
    inside = sizes[first:first + shared.shape[1]]
    columns[:len(inside)] = inside
    alike = np.empty(shared.shape, np.int32)
    for row, both in enumerate(shared):  # row by row, because products need twice the space
        alike[row] = both * np.int64(1_000_000) // (sizes[row] + columns - both)
    return alike


def best_of_strip(places: list[np.ndarray], alike: np.ndarray, first: int, worst: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Author's index, community and score of up to ``k`` new communities that beat ``worst``, which rises with them."""
    rows, found, scores = [], [], []
    for row, own in enumerate(places):
        # Likeness is at most a million, so that 2000 of them fit 32 bits.
        score = np.add.reduce(alike[own], axis=0, dtype=np.int32 if len(own) <= 2000 else np.int64)
        lo, hi = np.searchsorted(own, (first, first + len(score)))
        score[own[lo:hi] - first] = 0
        better = np.flatnonzero(score > worst[row])
        if len(better) > 4 * k:
            better = better[score[better] >= np.partition(score[better], -k)[-k]]
        if len(better):
            best = better[np.argsort(-score[better], kind="stable")[:k]]
            if len(best) == k:
                worst[row] = score[best[-1]]
            rows.append(np.full(len(best), row))
            found.append(best + first)
            scores.append(score[best].astype(np.int64))
    return tuple(np.concatenate(part) if part else np.zeros(0, np.int64) for part in (rows, found, scores))


def most_alike(tastes: DataFrame, known: DataFrame, k: int, cells: int = 1 << 24) -> DataFrame:
    """``(taste, position, subreddit_id, score)``: the ``k`` communities most like those of each taste.

    ``known`` comes from :func:`numbered`; ``tastes`` has ``taste``, the sorted
    ``places`` of its communities and ``n``, the authors that have just these.
    ``cells`` limits the part of the likeness table in one task.
    """
    communities, total = known.count(), tastes.count()
    width = max(1, min(math.ceil(communities / GROUPS), cells // max(communities, 1)))
    strips = math.ceil(communities / width)
    groups, blocks = groups_and_blocks(communities, total)
    # Neighbouring strips that a task looks at together.
    joined = max(1, min(math.ceil(strips / groups), cells // max(communities * width, 1)))
    # A number of partitions keeps small but slow groups apart.
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = known.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "size"))), lambda c: c["size"]).alias("sizes"))

    # Counting holds only the strip's table, so a task takes more tastes than a search.
    part = F.pmod(F.xxhash64("taste"), F.lit(max(1, math.ceil(total / (GROUPS * BLOCK_ROWS))))).cast("int")
    inside = tastes.select("n", "places", part.alias("part"), F.explode(F.array_distinct(
        F.transform("places", lambda p: F.floor(p / width).cast("int")))).alias("strip"))

    def count(key: tuple, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros((communities, width), np.int32)
        for rows in batches:
            add_shared(table, rows["places"], rows["n"], int(key[0]) * width)
        yield pd.DataFrame({"strip": [key[0]], "shared": [packed(table)]})
    shared = materialized(inside.repartition(tasks, "strip", "part").groupBy("strip", "part").applyInPandas(count, "strip int, shared binary"))

    def search(key: tuple, asking: pd.DataFrame, tables: pd.DataFrame) -> pd.DataFrame:
        worst, out = np.zeros(len(asking), np.int64), []
        for first, parts in tables.groupby(tables["strip"] // joined * joined):
            both = np.zeros((communities, joined * width), np.int32)
            for strip, part in zip(parts["strip"], parts["shared"]):
                both[:, (strip - first) * width:][:, :width] += unpacked(part, (communities, width))
            alike = likeness(both, np.asarray(parts["sizes"].iloc[0], np.int64), first * width)
            row, place, score = best_of_strip(asking["places"], alike, first * width, worst, k)
            out.append(pd.DataFrame({"taste": asking["taste"].to_numpy()[row], "place": place, "score": score}))
        return pd.concat(out) if out else pd.DataFrame({"taste": [], "place": [], "score": []})
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asking = tastes.select("taste", "places", F.pmod(F.xxhash64("taste"), F.lit(blocks)).cast("int").alias("block"),
                           each(groups).alias("group"))
    tables = shared.crossJoin(F.broadcast(sizes)).select(
        "*", (F.floor(F.col("strip") / joined) % groups).cast("int").alias("group"), each(blocks).alias("block"))
    asking, tables = (side.repartition(tasks, "block", "group").groupBy("block", "group") for side in (asking, tables))
    found = asking.cogroup(tables).applyInPandas(search, "taste long, place int, score long")
    order = Window.partitionBy("taste").orderBy(F.col("score").desc(), "place")
    best = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return best.join(known.select("place", "subreddit_id"), "place").select("taste", "position", "subreddit_id", "score")
