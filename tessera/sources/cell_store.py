"""A stored cell table that is changed by key range.

The cells lie in one folder per range of keys.  A version of the store is a small
table that names these folders.  A batch rewrites only the ranges that its keys
fall into and then publishes a new version, which takes the folders of all other
ranges over as they are.  Folders are never changed, so readers of a version
keep what they have, and a run that is cut short publishes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.kv import CELL_COLUMNS
from tessera.operators.layout import broadcast_if_small

VERSION = "low string, folder string"


def _publish(spark: SparkSession, ranges: list[tuple[str, str]], root: str) -> str:
    version = f"{root}/versions/{uuid.uuid4().hex}"
    spark.createDataFrame(sorted(ranges), VERSION).coalesce(1).write.parquet(version)
    return version


def _write(cells: DataFrame, root: str) -> dict[int, tuple[str, str]]:
    """Store ``cells`` by ``_range``; the lowest key and the folder of each."""
    folder = f"{root}/cells-{uuid.uuid4().hex}"
    cells.sortWithinPartitions("_range", "key").write.partitionBy("_range").parquet(folder)
    if cells.sparkSession.read.schema("key string, _range int").parquet(folder).isEmpty():
        return {}
    stored = cells.sparkSession.read.parquet(folder).groupBy("_range").agg(F.min("key").alias("low"))
    return {r["_range"]: (r["low"], f"{folder}/_range={r['_range']}") for r in stored.collect()}


def write_store(cells: DataFrame, root: str, ranges: int | None = None) -> str:
    """Store ``cells`` in about ``ranges`` key ranges of equal size; returns the version."""
    spark = cells.sparkSession
    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = cells.select(*CELL_COLUMNS).repartitionByRange(n, "key").withColumn("_range", F.spark_partition_id())
    return _publish(spark, list(_write(dealt, root).values()), root)


def read_ranges(spark: SparkSession, version: str) -> list[tuple[str, str]]:
    """Lowest key and folder of each range, in key order."""
    return sorted(map(tuple, spark.read.schema(VERSION).parquet(version).collect()))


def read_store(spark: SparkSession, version: str) -> DataFrame:
    folders = [folder for _, folder in read_ranges(spark, version)]
    schema = ", ".join(f"{c} string" for c in CELL_COLUMNS)
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def change_store(spark: SparkSession, version: str, root: str, gone: DataFrame, new: DataFrame | None = None) -> str:
    """A new version without the cells whose key is in ``gone``, and with the ``new`` cells, one per key.

    A new cell replaces the one with its key.  Keys beyond all ranges go to the
    nearest one.  Without a key in any range, the version stays the same.
    """
    ranges = read_ranges(spark, version) or [("", "")]

    def range_of(key: Column) -> Column:
        not_above = F.filter(F.array(*[F.lit(low) for low, _ in ranges[1:]]).cast("array<string>"), lambda low: low <= key)
        return F.size(not_above)
    keys = gone.select("key")
    if new is not None:
        keys = keys.unionByName(new.select("key"))
    keys = keys.where(F.col("key").isNotNull()).distinct()
    touched = {r[0] for r in keys.select(range_of(F.col("key"))).distinct().collect()}
    if not touched:
        return version
    cells = spark.createDataFrame([], ", ".join(f"{c} string" for c in CELL_COLUMNS))
    folders = [ranges[i][1] for i in sorted(touched) if ranges[i][1]]
    if folders:
        cells = spark.read.schema(cells.schema).parquet(*folders).join(broadcast_if_small(keys), "key", "left_anti")
    if new is not None:
        cells = cells.select(*CELL_COLUMNS).unionByName(new.select(*CELL_COLUMNS))
    written = _write(cells.withColumn("_range", range_of(F.col("key"))).repartitionByRange("_range", "key"), root)
    kept = [r for i, r in enumerate(ranges) if i not in touched and r[1]]
    return _publish(spark, kept + list(written.values()), root)
