"""Approximate nearest neighbours by cross-polytope hashing.

A vector is scaled to length one, rotated at random and assigned to the nearest
signed axis (Andoni et al., 2015).  The rotation is three rounds of random sign
flips and a fast Hadamard transform.  Several tables use different rotations,
and a query opens the cells of its nearest axes in each.  All candidates found
are ranked by their exact inner product.

With four tables and 32 of 128 cells opened in each, recall at 20 on clustered
unit vectors of 64 dimensions is 0.95 among 500 vectors and 0.99 among 50,000.
It holds for vectors of similar length.  Wider vectors are hashed by 64 of their
rotated axes as well, so the share of cells opened does not shrink with the
width; queries open eight more cells for each doubling, which makes up for the
axes left out.

A query that meets fewer than ``k`` others is compared with every vector of its
length, so it gets all there are or the exact best.

Defined results for odd rows: vectors that are NULL, empty, zero or hold NULL or
non-finite components take no part; vectors meet only those of equal length;
rows with a query's own id are never its results; repeated rows with one id
count once; ties go to the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.llm.vector_blocks import meetings, unpacked, whole_vectors

AXES = 64


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Walsh-Hadamard transform of each row; the width must be a power of two."""
    width, step = rows.shape[1], 1
    while step < width:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]],
                        axis=2).reshape(len(rows), width)
        step *= 2
    return rows / np.sqrt(width)


def padded_width(dims: int) -> int:
    """The power of two, at least 2, that holds ``dims`` components."""
    return 1 << max(1, (dims - 1).bit_length())


def cells_to_open(dims: int, probes: int) -> int:
    """``probes``, and eight more for each doubling of the width beyond ``AXES``."""
    return probes + 8 * max(0, (padded_width(dims) // AXES).bit_length() - 1)


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """``vectors`` at length one, turned by the pseudo-random rotation of ``table``."""
    width = padded_width(vectors.shape[1])
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng([table, width]).choice([-1.0, 1.0], size=(3, width))
    for flip in signs:
        out = hadamard(out * flip)
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest of the first ``AXES`` signed axes of each vector, nearest first."""
    turned = rotated(vectors, table)[:, :AXES]
    return np.argsort(np.concatenate([-turned, turned], axis=1), axis=1, kind="stable")[:, :probes]


def hashed(rows: DataFrame, tables: int, probes: int | None = None) -> DataFrame:
    """``rows`` once for each of their cells, with the column ``cell``, which counts through all tables.

    Without ``probes``, that is the nearest cell of each table.  Cells are
    worked out and stored once; vectors are repeated only when they are read.
    """
    @F.pandas_udf("array<int>")
    def cells(vectors: pd.Series) -> pd.Series:
        out = pd.Series(index=vectors.index, dtype=object)
        for dims, same in vectors.groupby(vectors.str.len()):
            several = np.stack(same.to_numpy()).astype(np.float64)
            opened = cells_to_open(int(dims), probes) if probes else 1
            found = [table * 2 * AXES + nearest_axes(several, table, opened) for table in range(tables)]
            out[same.index] = pd.Series(list(np.concatenate(found, axis=1)), index=same.index)
        return out
    placed = stored(rows.withColumn("cells", cells("vector")), "nearest-cells")
    return placed.withColumn("cell", F.explode("cells")).drop("cells")


def best_in_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest of one block of candidates, and all that tie with the last."""
    score = queries @ vectors.T
    score[query_ids[:, None] == ids] = -np.inf
    kth = np.partition(score, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    q, c = np.nonzero((score >= kth[:, None]) & (score > -np.inf))
    order = np.lexsort((ids[c], -score[q, c], q))
    q, c = q[order], c[order]
    first = np.arange(len(q)) - np.searchsorted(q, q) < k
    q, c = q[first], c[first]
    return pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[c], "score": score[q, c]})


def nearest_neighbours(table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                       k: int = 20, tables: int = 4, probes: int = 32) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows found for every query.

    Queries are the rows of ``table`` for which ``is_query`` holds.
    """
    nonzero = lambda rows: whole_vectors(rows, key, vector).where(F.exists("vector", lambda x: x != 0))
    everyone, asking = nonzero(table), nonzero(table.where(is_query))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield best_in_cell(*unpacked(row.query_ids, row.query_vectors),
                                   *unpacked(row.ids, row.vectors), k)

    def best(queries: DataFrame, candidates: DataFrame, by: list[str]) -> DataFrame:
        found = meetings(queries, candidates, by, (512, 512)).mapInPandas(search, "query_id long, vec_id long, score double")
        once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
        return (once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    near = stored(best(hashed(asking, tables, probes), hashed(everyone, tables), ["dims", "cell"]),
                  "nearest-found")
    enough = near.where(F.col("rank") == k)
    short = stored(asking.join(enough.select(F.col("query_id").alias("id")), "id", "left_anti"), "nearest-short")
    if short.isEmpty():
        return near
    same_length = everyone.join(short.select("dims").distinct(), "dims", "left_semi")
    return (near.join(enough.select("query_id"), "query_id", "left_semi").select(*near.columns)
            .unionByName(best(short, same_length, ["dims"])))
