"""Incremental jobs: per-cell and per-zone counts, the hotspot ranking, the
daily activity report, the cell store and comment validation.

Each ``run_*`` function starts (or restarts) one streaming query that reads
new input files from ``source``, keeps its progress under ``state`` and
processes everything available before returning.  Calling it again with the
same ``state`` after more files arrived continues from there: no row is lost
or counted twice.  The ``job(spark, tables_dir)`` functions run one query
over a dataset folder from scratch.

State stays bounded where the result is bounded: grid cells, zone texts and
days are aggregated in complete mode (no watermark, so late rows still count).
The cell store and the validated comments grow with the data; they live in
sink tables with a folder per batch, not in the query state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.operators import grid as G
from tessera.operators import kv as K
from tessera.operators.layout import with_global_rank
from tessera.operators.spatial import range_join
from tessera.plans.inputs import zone_rects
from tessera.session import fresh_dir
from tessera.sources.geo_text import load_trip_events, readable_points
from tessera.sources.tables import read_table
from tessera.streaming.sources import table_stream

ENTITY_COLUMNS = ["id", "display_name", "title", "subscribers", "created_utc"]


def _run(stream_writer, state: str) -> None:
    q = (stream_writer.option("checkpointLocation", f"{state}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _publish(batch: DataFrame, epoch: int, path: str) -> None:
    """Store the output of one batch in a folder of its own, so readers keep the version before."""
    batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The version that the last batch published."""
    versions = spark.read.parquet(path)
    last = versions.agg(F.max("epoch")).first()[0]
    return versions.where(F.col("epoch") == F.lit(last)).drop("epoch")


def _stream_cell_counts(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    events = load_trip_events(table_stream(spark, source, "trip_records", max_files)).rows
    cells = G.clip_study_area(G.assign_grid_cells(events))
    return cells.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("cnt"))


def run_cell_counts(spark: SparkSession, source: str, state: str,
                    max_files: int | None = None) -> DataFrame:
    """Per-cell pickup counts of the study grid, updated per batch."""
    counts = _stream_cell_counts(spark, source, max_files)
    _run(counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, epoch: _publish(batch, epoch, f"{state}/cell_counts")), state)
    return _latest(spark, f"{state}/cell_counts")


def run_hotspot_ranking(spark: SparkSession, source: str, state: str,
                        max_files: int | None = None) -> DataFrame:
    """The Gi* ranking, recomputed from all counts after each batch."""
    counts = _stream_cell_counts(spark, source, max_files)

    def publish(batch: DataFrame, epoch: int) -> None:
        # The ranking reads its input more than once, so it works from a
        # stored copy of this batch's counts rather than the batch itself.
        batch.write.mode("overwrite").parquet(f"{state}/counts/epoch={epoch}")
        counts = spark.read.parquet(f"{state}/counts/epoch={epoch}")
        ranked = G.rank_by_score(G.gi_star_scores(counts)).select("rank", "x", "y", "z")
        _publish(ranked, epoch, f"{state}/ranking")

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), state)
    return _latest(spark, f"{state}/ranking")


def run_zone_counts(spark: SparkSession, source: str, zones: DataFrame, state: str,
                    max_files: int | None = None) -> DataFrame:
    """Pickups per zone text (strict parsing), joined to the static zones."""
    trips = table_stream(spark, source, "trip_records", max_files)
    points = readable_points(trips, "pickup_point", strict=True, keep=("trip_id",))
    pairs = range_join(zones, points)
    counts = pairs.groupBy("rectangle").agg(F.count(F.lit(1)).alias("count"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(
        lambda batch, epoch: _publish(batch, epoch, f"{state}/zone_counts")), state)
    return _latest(spark, f"{state}/zone_counts")


def run_daily_activity(spark: SparkSession, source: str, state: str,
                       max_files: int | None = None) -> DataFrame:
    """The most-active-days report over two streams, re-ranked per batch."""
    day = F.to_date("created_utc").cast("timestamp_ntz").alias("day")
    subs = table_stream(spark, source, "submissions", max_files).where(
        F.col("created_utc").isNotNull()).select(day, F.lit(1).alias("s"), F.lit(0).alias("c"))
    coms = table_stream(spark, source, "comments", max_files).where(
        F.col("created_utc").isNotNull()).select(day, F.lit(0).alias("s"), F.lit(1).alias("c"))
    daily = subs.unionByName(coms).groupBy("day").agg(
        F.sum("s").cast("bigint").alias("submissions"), F.sum("c").cast("bigint").alias("comments"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/days/epoch={epoch}")
        days = spark.read.parquet(f"{state}/days/epoch={epoch}").withColumn("total_events", F.col("submissions") + F.col("comments"))
        ranked = with_global_rank(days, [F.col("total_events").desc(), F.col("day").asc()])
        _publish(ranked.select("rank", "day", "submissions", "comments", "total_events"), epoch,
                 f"{state}/daily_activity")

    _run(daily.writeStream.outputMode("complete").foreachBatch(publish), state)
    return _latest(spark, f"{state}/daily_activity")


def run_kv_ingest(spark: SparkSession, source: str, state: str,
                  max_files: int | None = None) -> DataFrame:
    """The cell store kept current as entity rows stream in.

    Each batch stores its largest-``seq`` write per key in a folder of its own,
    and reading picks the largest ``seq`` over all batches.  Nothing stored is
    ever changed, so a batch that is cut short and replayed only writes its own
    folder again.  :func:`compact_cells` writes the current store as one table.
    """
    rows = table_stream(spark, source, "entity_rows", max_files)

    def append(batch: DataFrame, epoch: int) -> None:
        _publish(K.latest_cells(K.unpivot_cells(batch, "id", "seq", ENTITY_COLUMNS)), epoch, f"{state}/cells")

    _run(rows.writeStream.foreachBatch(append), state)
    return current_cells(spark, state)


def current_cells(spark: SparkSession, state: str) -> DataFrame:
    """The cell store of all batches so far."""
    return K.latest_cells(spark.read.parquet(f"{state}/cells").drop("epoch")).select(*K.CELL_COLUMNS)


def compact_cells(spark: SparkSession, state: str, path: str) -> DataFrame:
    """Write the current store as one table to the new folder ``path``."""
    current_cells(spark, state).write.parquet(path)
    return spark.read.parquet(path)


def comment_status(comments: DataFrame, submissions: DataFrame, authors: DataFrame) -> DataFrame:
    """Comments with ``status``: not_null, check, orphan or accepted."""
    posts = submissions.select(F.col("submission_id").alias("_post")).distinct()
    people = authors.select(F.col("author_id").alias("_author")).distinct()
    j = (comments.join(posts, F.col("submission_id") == F.col("_post"), "left")
         .join(people, F.col("author_id") == F.col("_author"), "left"))
    status = (F.when(F.col("submission_id").isNull() | F.col("author_id").isNull(), "not_null")
              .when(F.coalesce(F.col("score") < 0, F.lit(False)), "check")
              .when(F.col("_post").isNull() | F.col("_author").isNull(), "orphan")
              .otherwise("accepted"))
    return j.withColumn("status", status).drop("_post", "_author")


def run_comment_validation(spark: SparkSession, source: str, submissions: DataFrame,
                           authors: DataFrame, state: str, max_files: int | None = None) -> DataFrame:
    """Validate streamed comments against the static parents.

    Exact repeated rows pass once however far apart they arrive; the query state
    keeps a digest of each row seen, in which NULL and empty text differ.  Every
    batch is written once, split into the table of clean comments and the
    quarantine, so a replayed batch overwrites rather than duplicates its output.
    Both can be read on their own with :func:`validated_comments`.
    """
    comments = table_stream(spark, source, "comments", max_files)
    whole_row = F.to_json(F.struct(*comments.columns), {"ignoreNullFields": "false"})
    stream = comments.withColumn("_row", F.sha2(whole_row, 256)).dropDuplicates(["_row"]).drop("_row")
    kind = F.when(F.col("status") == "accepted", "clean").otherwise("quarantine")
    checked = comment_status(stream, submissions, authors).withColumn("kind", kind)
    _run(checked.writeStream.foreachBatch(lambda batch, epoch: batch.withColumn("epoch", F.lit(epoch)).write.mode(
        "overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("kind", "epoch").parquet(f"{state}/comments")), state)
    both = [validated_comments(spark, state, kind, checked.schema) for kind in ("clean", "quarantine")]
    return both[0].unionByName(both[1]).select("comment_id", "submission_id", "status")


def validated_comments(spark: SparkSession, state: str, kind: str, schema: StructType) -> DataFrame:
    """The ``clean`` comments of all batches so far, or the ``quarantine`` with the status of each."""
    stored = spark.read.schema(StructType([*schema, StructField("epoch", LongType())])).parquet(f"{state}/comments")
    return stored.where(F.col("kind") == kind).drop("kind", "epoch")


def streaming_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_cell_counts(spark, tables_dir, fresh_dir(spark, "streaming_cell_counts"))


def streaming_hotspot_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_hotspot_ranking(spark, tables_dir, fresh_dir(spark, "streaming_hotspot_ranking"))


def streaming_zone_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = zone_rects(spark, tables_dir, strict=True)
    return run_zone_counts(spark, tables_dir, zones, fresh_dir(spark, "streaming_zone_counts"))


def streaming_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_daily_activity(spark, tables_dir, fresh_dir(spark, "streaming_daily_activity"))


def streaming_kv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_kv_ingest(spark, tables_dir, fresh_dir(spark, "streaming_kv_ingest"))


def streaming_comment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_comment_validation(spark, tables_dir, read_table(spark, tables_dir, "submissions"),
                                  read_table(spark, tables_dir, "authors"),
                                  fresh_dir(spark, "streaming_comment_validation"))


VALIDATED_COMMENTS_SQL = """SELECT comment_id, submission_id, CASE
  WHEN submission_id IS NULL OR author_id IS NULL THEN 'not_null'
  WHEN coalesce(score < 0, FALSE) THEN 'check'
  WHEN submission_id NOT IN (SELECT submission_id FROM submissions)
    OR author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL) THEN 'orphan'
  ELSE 'accepted' END AS status FROM (SELECT DISTINCT * FROM comments)"""
