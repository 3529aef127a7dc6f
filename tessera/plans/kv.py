"""Cell-store jobs: build the store from ``entity_rows`` and apply batches.

Each job first builds the store (largest ``seq`` winning per key) and
writes it laid out by key, then works on the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import kv as K
from tessera.session import fresh_dir
from tessera.sources.cell_store import change_store, read_store, write_store
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

ENTITY_COLUMNS = ["id", "display_name", "title", "subscribers", "created_utc"]
SCAN_START, SCAN_END = "15", "2"


def build_version(spark: SparkSession, tables_dir: str, location: str) -> str:
    """Ingest ``entity_rows`` into a store at ``location``; report key collisions. Returns its version."""
    rows = read_table(spark, tables_dir, "entity_rows")
    writes = K.unpivot_cells(rows, "id", "seq", ENTITY_COLUMNS)
    K.key_collisions(writes).write.parquet(f"{location}/collisions")
    version = write_store(K.latest_cells(writes), f"{location}/store")
    n = spark.read.parquet(f"{location}/collisions").count()
    if n:
        log.warning("%d keys were written from more than one (id, column) pair", n)
    return version


def build_store(spark: SparkSession, tables_dir: str, location: str) -> DataFrame:
    """The cells of :func:`build_version`."""
    return read_store(spark, build_version(spark, tables_dir, location))


def kv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cell store of ``entity_rows``."""
    return build_store(spark, tables_dir, fresh_dir(spark, "kv_ingest"))


def cell_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a cell in the order of writing, with its old and new value."""
    return K.change_log(K.unpivot_cells(read_table(spark, tables_dir, "entity_rows"), "id", "seq", ENTITY_COLUMNS))


def subreddit_cells(subreddits: DataFrame) -> DataFrame:
    """Cells of the community table: id is the decimal subreddit_id."""
    rows = subreddits.select(
        F.col("subreddit_id").cast("string").alias("id"), "display_name", "title",
        F.date_format("created_utc", "yyyy-MM-dd HH:mm:ss").alias("created_utc"),
        F.col("subscribers").cast("string").alias("subscribers"), F.lit(0).alias("seq"))
    return K.unpivot_cells(rows, "id", "seq", ["id", "display_name", "title", "created_utc",
                                              "subscribers"]).drop("seq")


def kv_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store merged with cells built from ``subreddits``; conflicting batch
    keys are reported and left out.  Only the key ranges of the batch are rewritten."""
    root = fresh_dir(spark, "kv_upsert")
    version = build_version(spark, tables_dir, root)
    merged, conflicts = K.batch_cells(subreddit_cells(read_table(spark, tables_dir, "subreddits")))
    conflicts.write.parquet(f"{root}/conflicts")
    return read_store(spark, change_store(spark, version, f"{root}/store", merged.select("key"), merged))


def kv_multiget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to the ``get`` requests of ``cell_requests``, in request order."""
    store = build_store(spark, tables_dir, fresh_dir(spark, "kv_multiget"))
    gets = read_table(spark, tables_dir, "cell_requests").where(F.col("op") == "get")
    return K.kv_multiget(store, gets)


def kv_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names of ids from '15' to '2' in byte order, in key order."""
    store = build_store(spark, tables_dir, fresh_dir(spark, "kv_range_scan"))
    return K.kv_range_scan(store, SCAN_START, SCAN_END, "display_name")


def kv_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store without the cells named by ``delete`` requests; only their key ranges are rewritten."""
    root = fresh_dir(spark, "kv_delete")
    version = build_version(spark, tables_dir, root)
    deletes = read_table(spark, tables_dir, "cell_requests").where(F.col("op") == "delete")
    return read_store(spark, change_store(spark, version, f"{root}/store", deletes))


def kv_scan_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells under every id prefix that the ``get`` requests begin with."""
    store = build_store(spark, tables_dir, fresh_dir(spark, "kv_scan_prefix"))
    gets = read_table(spark, tables_dir, "cell_requests").where(F.col("op") == "get")
    return K.kv_scan_prefix(store, gets.select(F.substring_index("key", "_", 1).alias("prefix")))


def cell_store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store after the requested deletes, as one wide row per entity."""
    out = fresh_dir(spark, "cell_store_export")
    K.wide_rows(kv_delete(spark, tables_dir), ENTITY_COLUMNS[1:]).write.parquet(out)
    return spark.read.parquet(out)


_WRITES = """SELECT seq, _id || '_' || column_name AS key, _id AS id, column_name, value FROM (
  UNPIVOT (SELECT seq, id AS _id, coalesce(id, '') AS id, coalesce(display_name, '') AS display_name,
    coalesce(title, '') AS title, coalesce(subscribers, '') AS subscribers,
    coalesce(created_utc, '') AS created_utc FROM entity_rows WHERE id IS NOT NULL AND id <> '')
  ON id, display_name, title, subscribers, created_utc INTO NAME column_name VALUE value)"""

CELL_STORE_SQL = f"""SELECT key, arg_max(id, seq) AS id, arg_max(column_name, seq) AS column_name,
  arg_max(value, seq) AS value FROM ({_WRITES}) GROUP BY key"""

UPSERT_SQL = f"""WITH store AS ({CELL_STORE_SQL}),
b AS (SELECT id || '_' || column_name AS key, id, column_name, value FROM (
  UNPIVOT (SELECT CAST(subreddit_id AS VARCHAR) AS id, coalesce(display_name, '') AS display_name,
    coalesce(title, '') AS title, coalesce(strftime(created_utc, '%Y-%m-%d %H:%M:%S'), '') AS created_utc,
    coalesce(CAST(subscribers AS VARCHAR), '') AS subscribers, CAST(subreddit_id AS VARCHAR) AS sid
    FROM subreddits)
  ON sid, display_name, title, created_utc, subscribers INTO NAME column_name VALUE value)),
b2 AS (SELECT CASE WHEN column_name = 'sid' THEN id || '_id' ELSE key END AS key, id,
  CASE WHEN column_name = 'sid' THEN 'id' ELSE column_name END AS column_name, value FROM b),
ok AS (SELECT key, min(id) AS id, min(column_name) AS column_name, min(value) AS value FROM b2
  GROUP BY key HAVING count(DISTINCT value) = 1)
SELECT key, id, column_name, value FROM store WHERE key NOT IN (SELECT key FROM ok)
UNION ALL SELECT key, id, column_name, value FROM ok"""

MULTIGET_SQL = f"""WITH store AS ({CELL_STORE_SQL})
SELECT r.pos, r.key, coalesce(s.value, '') AS value FROM cell_requests r
LEFT JOIN store s ON s.key = r.key WHERE r.op = 'get'"""

RANGE_SCAN_SQL = f"""WITH store AS ({CELL_STORE_SQL})
SELECT row_number() OVER (ORDER BY key) AS rank, key, id, value FROM store
WHERE id >= '15' AND id <= '2' AND column_name = 'display_name'"""

DELETE_SQL = f"""WITH store AS ({CELL_STORE_SQL})
SELECT * FROM store WHERE key NOT IN (SELECT key FROM cell_requests WHERE op = 'delete')"""

SCAN_PREFIX_SQL = f"""WITH store AS ({CELL_STORE_SQL}),
p AS (SELECT DISTINCT string_split(key, '_')[1] AS prefix FROM cell_requests WHERE op = 'get')
SELECT row_number() OVER (ORDER BY prefix, key) AS rank, prefix, key, id, value
FROM p JOIN store ON starts_with(key, prefix)"""

EXPORT_SQL = f"""SELECT id AS entity_id, max(value) FILTER (WHERE column_name = 'display_name') AS display_name,
  max(value) FILTER (WHERE column_name = 'title') AS title,
  max(value) FILTER (WHERE column_name = 'subscribers') AS subscribers,
  max(value) FILTER (WHERE column_name = 'created_utc') AS created_utc, CAST(count(*) AS BIGINT) AS cells
FROM ({DELETE_SQL}) GROUP BY id"""

CHANGE_LOG_SQL = f"""SELECT seq, key, old_value, value AS new_value FROM (
  SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS old_value FROM ({_WRITES}))
WHERE old_value IS DISTINCT FROM value"""
