"""Exact top-k search by inner product over an impact-ordered index.

Every block of candidates is an index of postings (candidate, dimension,
value), cut into segments by the size of the value, its impact.  Segments are
processed from the highest impact down, for all queries at once.  What the
unprocessed rest can still add to a score is bounded by the lengths of the rest
and of the query; once that proves which few candidates can be among a query's
best, those alone are scored exactly.

Defined results for odd rows: vectors that are NULL, empty or hold NULL or
non-finite components take no part; vectors meet only those of equal length;
repeated rows count once; rows with a query's own id are never its results; ties
go to the smaller id.  Scores must fit 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vector_blocks import meetings, unpacked, whole_vectors


def impact_segments(vectors: np.ndarray, segments: int = 6) -> list[tuple[np.ndarray, np.ndarray]]:
    """Posting segments by falling impact, each as a matrix, with the length of each
    candidate's unprocessed rest after it."""
    impact = np.abs(vectors)
    edges = np.quantile(impact, np.linspace(1, 0, segments + 1)[1:-1]) if vectors.size else []
    out, rest = [], vectors.astype(np.float64)
    for edge in [*edges, -1.0]:
        segment = np.where((np.abs(rest) > edge) & (rest != 0), rest, 0.0)
        rest = rest - segment
        out.append((segment, np.linalg.norm(rest, axis=1)))
    return out


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, candidate id and score of each query's ``k`` best candidates in one block."""
    score, length = np.zeros((len(queries), len(ids))), np.linalg.norm(queries, axis=1)
    score[query_ids[:, None] == ids] = -np.inf
    for segment, rest in impact_segments(vectors):
        score += queries @ segment.T
        slack = length[:, None] * rest * (1 + 1e-9) + 1e-6
        certain = score - slack
        kth = (np.partition(certain, -k, axis=1)[:, -k] if len(ids) > k
               else np.full(len(queries), -np.finfo(float).max))
        possible = score + slack >= np.maximum(kth, -np.finfo(float).max)[:, None]
        if possible.sum() <= 4 * k * len(queries):
            break
    q, c = np.nonzero(possible)
    exact = np.einsum("ij,ij->i", queries[q].astype(np.int64), vectors[c].astype(np.int64))
    order = np.lexsort((ids[c], -exact, q))
    q, c, exact = q[order], c[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q][place < k], ids[c][place < k], exact[place < k]


def exact_top_k(table: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding",
                k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best candidates of every query.

    Components become ``floor(scale * x)``.  Queries are the rows of ``table``
    for which ``is_query`` holds; candidates are all others.
    """
    whole = lambda rows: whole_vectors(rows, key, vector).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = best_in_block(*unpacked(row.query_ids, row.query_vectors),
                                      *unpacked(row.ids, row.vectors), k)
                yield pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found)))
    found = meetings(whole(table.where(is_query)), whole(table), ["dims"], (512, 2048)).mapInPandas(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
