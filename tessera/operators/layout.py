"""Plan-shaping helpers: size-checked broadcast and distributed global ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import ensure_checkpoint_dir

# Above this estimated size a side is joined by shuffle instead of broadcast.
BROADCAST_MAX_BYTES = 64 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Size of ``df`` in memory: 16 bytes per row and column, plus the length of texts.

    One distributed aggregation over ``df``, so call it on stored or small
    inputs; nested columns count as their text form.
    """
    per_row = F.lit(16 * len(df.columns))
    for name, kind in df.dtypes:
        if kind in ("string", "binary"):
            per_row = per_row + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            per_row = per_row + F.coalesce(F.length(F.to_json(F.struct(F.col(f"`{name}`")))), F.lit(0))
    return df.agg(F.sum(per_row.cast("long"))).first()[0] or 0


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Hint a broadcast only after measuring the side's size; otherwise leave the
    join strategy to the planner (sort-merge or shuffled hash, AQE skew split)."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def with_global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Append the 1-based position of each row in ``order``, computed without
    moving all rows to one task.

    Rows are range-partitioned and sorted by ``order``; each partition then
    holds one contiguous slice of the ranking and numbers its rows.  That
    numbered table is checkpointed into the shared checkpoint folder, so the
    per-partition counts and the rows are read from the same stored
    partitions - also after a lost executor - and nothing upstream runs
    twice.  A small per-partition count gives each partition its offset,
    broadcast back by partition id.  The result stays in rank order across
    and within partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    low_bits = (1 << 33) - 1
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(low_bits))))
    ordered = ordered.checkpoint(eager=True)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_pid", "left")
    return ranked.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("bigint")
    ).drop("_pid", "_local", "_offset")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "position", salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``name``.

    A group may hold a large share of all rows, so rows are first spread over
    ``salt_buckets`` sub-groups by a hash of the whole row; each sub-group
    keeps its own first ``k``, and only those candidates meet per group.
    The candidates always contain the true first ``k``, so the result is exact.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    first = F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order))
    candidates = salted.withColumn("_r", first).where(F.col("_r") <= k).drop("_r", "_salt")
    final = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return candidates.withColumn(name, final.cast("int")).where(F.col(name) <= k)


def group_medians(df: DataFrame, group: str, value: str, tie: str, name: str = "median") -> DataFrame:
    """``group`` and the exact median of ``value`` per group; the mean of the middle two for an even number.

    All rows are ranked together by group, value and ``tie``, so a group with
    half of all rows is spread over many tasks, and only its middle rows are kept.
    """
    rows = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, value, tie)
    ranked = with_global_rank(rows, [F.col(group), F.col(value), F.col(tie)], "_rank")
    sizes = ranked.groupBy(group).agg(F.min("_rank").alias("_first"), F.count("*").alias("_n"))
    middle = [F.col("_first") + F.expr(f"(_n - {odd}) div 2") for odd in (1, 0)]
    found = ranked.join(broadcast_if_small(sizes), group).where(F.col("_rank").isin(*middle))
    return found.groupBy(group).agg(F.avg(value).alias(name))
