"""Vectors packed into blocks, so that queries meet candidates as matrices and not row by row."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.layout import broadcast_if_small
from tessera.session import materialized


def whole_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, vector, dims`` of the rows whose vector is not NULL, not empty and has only finite numbers.

    Single-precision vectors stay so until they are compared, at half the size.
    """
    kind = dict(table.dtypes)[vector]
    v = F.col(vector).cast(kind if kind == "array<float>" else "array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.select(F.col(key).cast("long").alias("id"), v.alias("vector"), F.size(v).alias("dims")).where(
        F.col("id").isNotNull() & (F.col("dims") > 0) & finite)


def in_blocks(rows: DataFrame, by: list[str], counts: DataFrame) -> DataFrame:
    """``by, block, ids, vectors``: the rows of each group, dealt over its number of ``blocks`` in ``counts``.

    The vectors of a block follow each other in one array.  Rows are shuffled by
    block only, so a large group never meets in one task.
    """
    dealt = rows.join(broadcast_if_small(counts), by).withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.col("blocks")))
    packed = dealt.groupBy(*by, "block").agg(F.collect_list(F.struct("id", "vector")).alias("rows"))
    return packed.select(*by, "block", F.col("rows.id").alias("ids"), F.flatten("rows.vector").alias("vectors"))


def meetings(queries: DataFrame, candidates: DataFrame, by: list[str], sizes: tuple[int, int]) -> DataFrame:
    """Every block of queries beside every block of candidates of the same group.

    Groups are counted first and dealt over as many blocks of about ``sizes``
    rows as they need, so a group that holds most rows spreads over many tasks.
    Repeated rows meet in one block, where :func:`unpacked` counts them once.
    """
    counts = [materialized(rows.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks")))
              for rows, size in zip((queries, candidates), sizes)]
    asking = (in_blocks(queries, by, counts[0]).join(counts[1], by)
              .select(*by, F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")))
    return asking.join(in_blocks(candidates, by, counts[1]), [*by, "block"]).drop(*by, "block")


def unpacked(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block in order, each once, and a matrix of their vectors."""
    once, first = np.unique(ids, return_index=True)
    return once, vectors.reshape(len(ids), -1)[first].astype(np.float64)
