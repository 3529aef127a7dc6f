"""A key-value cell store as a long table ``(key, id, column_name, value)``.

Wide entity rows are unpivoted into one cell per (id, column); the key is
``<id>_<column>`` and compares by bytes.  Bulk operations - ingest, upsert,
multi-get, range scan, delete - are joins and aggregations over the whole
store, so a batch of a million lookups costs one join, not a million seeks.
Stored stores are range-partitioned and sorted by key, so Parquet min/max
statistics let a key or id range skip the rest of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.layout import (BROADCAST_MAX_BYTES, broadcast_if_small, estimated_bytes,
                                      with_global_rank)
from tessera.session import materialized

CELL_COLUMNS = ("key", "id", "column_name", "value")


def unpivot_cells(rows: DataFrame, id_col: str = "id", seq_col: str = "seq",
                  columns: list[str] | None = None) -> DataFrame:
    """``(seq, key, id, column_name, value)``: one write per kept row and data column.

    A row with a NULL or empty id is skipped; an id of spaces is kept as it
    is.  The id column is a data column too.  NULL values are written as the
    empty string.
    """
    if id_col not in rows.columns:
        raise ValueError(f"input has no {id_col!r} column")
    data = columns or [c for c in rows.columns if c != seq_col]
    kept = rows.where(F.col(id_col).isNotNull() & (F.col(id_col) != ""))
    wide = kept.select(F.col(seq_col).alias("seq"), F.col(id_col).cast("string").alias("_id"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in data])
    long = wide.unpivot(["seq", "_id"], data, "column_name", "value")
    return long.select("seq", F.concat(F.col("_id"), F.lit("_"), F.col("column_name")).alias("key"),
                       F.col("_id").alias("id"), "column_name", "value")


def latest_cells(writes: DataFrame) -> DataFrame:
    """The write with the largest ``seq`` of every key wins whole.

    ``max_by`` aggregates map-side, so an id written many times is reduced
    before the shuffle.
    """
    won = writes.groupBy("key").agg(
        F.max_by(F.struct("id", "column_name", "value"), F.col("seq")).alias("w"),
        F.max("seq").alias("seq"))
    return won.select("key", "w.id", "w.column_name", "w.value", "seq")


def change_log(writes: DataFrame, bands: int = 32) -> DataFrame:
    """``(seq, key, old_value, new_value)`` of the writes that change their cell, from :func:`unpivot_cells`.

    ``old_value`` is NULL for a new key; writes that repeat the value are left
    out.  The log is cut into ``bands`` of writes in a row.  Each write is
    compared within its band, and a key's first write in a band with what the
    bands before left, so a cell with most of the writes is spread over tasks.
    """
    writes = materialized(writes.select("seq", "key", "value"))
    cuts = writes.agg(F.percentile_approx("seq", [i / bands for i in range(1, bands)])).first()[0] or []
    band = sum((F.when(F.col("seq") > cut, 1).otherwise(0) for cut in sorted(set(cuts))), F.lit(0))
    dealt = writes.withColumn("band", band)
    left = dealt.groupBy("key", "band").agg(F.max_by("value", F.struct("seq", "value")).alias("left"))
    found = left.select("key", "band", F.lag("left").over(Window.partitionBy("key").orderBy("band")).alias("found"))
    in_band = Window.partitionBy("key", "band").orderBy("seq", "value")
    old = F.coalesce(F.lag("value").over(in_band), "found")
    compared = dealt.join(found, ["key", "band"]).withColumn("old_value", old)
    return compared.where(~F.col("old_value").eqNullSafe(F.col("value"))).select(
        "seq", "key", "old_value", F.col("value").alias("new_value"))


def kv_ingest(rows: DataFrame, id_col: str = "id", seq_col: str = "seq") -> DataFrame:
    """The cell store built from wide rows, later writes winning."""
    return latest_cells(unpivot_cells(rows, id_col, seq_col)).select(*CELL_COLUMNS)


def read_entity_csv(spark, path: str, id_col: str = "id") -> DataFrame:
    """Wide entity rows from header CSV files, every column as text, with a
    ``seq`` column giving the write order: file, offset of the split within
    the file, then the row's order in the split.  Later rows win.

    A file without a header, or without an ``id_col`` column, is an error.
    """
    rows = (spark.read.option("header", "true").option("inferSchema", "false")
            .option("escape", '"').option("multiLine", "false").csv(path))
    if not rows.columns or id_col not in rows.columns:
        raise ValueError(f"entity file has no {id_col!r} column: {rows.columns}")
    seq = F.struct(F.col("_metadata.file_path").alias("file"),
                   F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("line"))
    return rows.select(seq.alias("seq"), *rows.columns)


def key_collisions(writes: DataFrame) -> DataFrame:
    """Keys written from more than one (id, column) pair, such as id ``a_b`` with
    column ``c`` and id ``a`` with column ``b_c``."""
    pairs = writes.select("key", "id", "column_name").distinct()
    return pairs.groupBy("key").agg(F.count(F.lit(1)).alias("n_pairs")).where(F.col("n_pairs") > 1)


def layout_by_key(store: DataFrame) -> DataFrame:
    n = int(store.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return store.repartitionByRange(n, "key").sortWithinPartitions("key")


def batch_cells(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split batch cells ``(key, id, column_name, value)`` into the ones to merge
    and the conflicting keys (one key given two different values)."""
    per_key = batch.groupBy("key").agg(F.count_distinct("value").alias("n_values"),
                                       F.min_by(F.struct("id", "column_name", "value"),
                                                F.col("value")).alias("c"))
    conflicts = per_key.where(F.col("n_values") > 1).select("key")
    merged = per_key.where(F.col("n_values") == 1).select("key", "c.id", "c.column_name", "c.value")
    return merged, conflicts


def kv_upsert(store: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge ``batch`` cells into ``store``; returns ``(new_store, conflicts)``.

    Every non-conflicting batch cell replaces the stored cell with its key (an
    empty value included) or is added; other stored cells stay.
    """
    merged, conflicts = batch_cells(batch)
    kept = store.join(broadcast_if_small(merged.select("key")), "key", "left_anti")
    return kept.select(*CELL_COLUMNS).unionByName(merged.select(*CELL_COLUMNS)), conflicts


def kv_multiget(store: DataFrame, requests: DataFrame) -> DataFrame:
    """``(pos, key, value)`` per request in ``pos`` order; a missing key gives ''.

    When the distinct requested keys are small (measured first), the store is
    first cut to those keys by a broadcast semi-join, so a small batch of
    lookups reads the store once and shuffles only the matching cells.
    """
    values = store.select("key", "value")
    keys = requests.select("key").distinct()
    if estimated_bytes(keys) <= BROADCAST_MAX_BYTES:
        values = values.join(F.broadcast(keys), "key", "left_semi")
    answered = requests.select("pos", "key").join(values, "key", "left")
    return answered.select("pos", "key", F.coalesce(F.col("value"), F.lit("")).alias("value")).orderBy("pos")


def kv_range_cells(store: DataFrame, start_id: str, end_id: str,
                   column: str = "display_name") -> DataFrame:
    """Cells of ``column`` whose whole id lies in ``[start_id, end_id]`` by bytes.

    Both predicates are plain comparisons, so they reach a stored store's
    Parquet scan and skip row groups outside the id range.
    """
    return store.where(F.col("id").between(F.lit(start_id), F.lit(end_id))
                       & (F.col("column_name") == F.lit(column)))


def kv_range_scan(store: DataFrame, start_id: str, end_id: str,
                  column: str = "display_name") -> DataFrame:
    """:func:`kv_range_cells`, ranked by key."""
    hit = kv_range_cells(store, start_id, end_id, column)
    return with_global_rank(hit, [F.col("key").asc()]).select("rank", "key", "id", "value")


def kv_delete(store: DataFrame, keys: DataFrame) -> DataFrame:
    """The store without the cells whose key equals a delete key."""
    gone = broadcast_if_small(keys.select("key").distinct())
    return store.join(gone, "key", "left_anti").select(*CELL_COLUMNS)


def kv_scan_prefix(store: DataFrame, prefixes: DataFrame) -> DataFrame:
    """``(rank, prefix, key, id, value)`` of every cell whose key starts with one of ``prefixes``.

    A cell offers the beginnings of its key, one for each prefix length in use,
    and meets the prefixes by equality.  The empty prefix fits every cell and
    needs no join.  Ranked by prefix, then key, both by bytes.
    """
    asked = materialized(prefixes.where(F.col("prefix").isNotNull()).select("prefix").distinct())
    lengths = sorted(r[0] for r in asked.select(F.length("prefix")).distinct().collect())
    begins = F.filter(F.array(*[F.lit(n) for n in lengths if n]).cast("array<int>"), lambda n: n <= F.length("key"))
    offered = store.select("key", "id", "value", F.explode(begins).alias("n")).withColumn(
        "prefix", F.substring("key", F.lit(1), F.col("n"))).drop("n")
    found = offered.join(broadcast_if_small(asked), "prefix")
    if 0 in lengths:
        found = found.unionByName(store.select("key", "id", "value", F.lit("").alias("prefix")))
    return with_global_rank(found, [F.col("prefix").asc(), F.col("key").asc()]).select(
        "rank", "prefix", "key", "id", "value")


def wide_rows(store: DataFrame, columns: list[str]) -> DataFrame:
    """One row per id with a cell left: ``entity_id``, ``columns`` and ``cells``, their number.

    The inverse of :func:`unpivot_cells`: a missing cell is NULL, an empty one
    the empty string.
    """
    return store.groupBy(F.col("id").alias("entity_id")).agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns],
        F.count("*").alias("cells"))
