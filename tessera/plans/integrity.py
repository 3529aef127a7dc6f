"""Integrity jobs over the forum tables: constraint checks, the validated and
the quarantining batch loads, and deletes and key changes that cascade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import integrity as I
from tessera.operators.reports import community_health
from tessera.plans.forum import refresh_reports
from tessera.session import fresh_dir
from tessera.sources.sinks import materialize_table
from tessera.sources.tables import read_table

SCHEMA = I.FORUM


class ConstraintViolation(RuntimeError):
    """Raised when a validated load finds broken constraints."""

    def __init__(self, broken: list[str], summary: DataFrame):
        super().__init__("forum load refused; broken constraints: " + ", ".join(broken))
        self.broken = broken
        self.summary = summary


def forum_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The four forum tables, parents first."""
    return {t: read_table(spark, tables_dir, t) for t in SCHEMA.load_order}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated primary-key values of the four tables."""
    t = forum_tables(spark, tables_dir)
    return _union([I.check_primary_key(t[n], n, SCHEMA.keys[n]) for n in SCHEMA.load_order])


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in required columns, one row per row and column."""
    t = forum_tables(spark, tables_dir)
    return _union([I.check_not_null(t[n], n, SCHEMA.keys[n],
                                    [c.columns[0] for c in SCHEMA.of(n, "nn")])
                   for n in SCHEMA.load_order])


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row."""
    t = forum_tables(spark, tables_dir)
    fks = [c for c in SCHEMA.constraints if c.kind == "fk"]
    return _union([I.check_foreign_key(t[c.table], t[c.parent], c, SCHEMA.keys[c.table])
                   for c in fks])


def check_row_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking the non-negative checks, one row per row and check."""
    t = forum_tables(spark, tables_dir)
    tables = [n for n in SCHEMA.load_order if SCHEMA.of(n, "chk")]
    return _union([I.check_row_rules(t[n], n, SCHEMA.keys[n], SCHEMA.of(n, "chk")) for n in tables])


def forum_constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each of the seventeen declared constraints."""
    return I.constraint_violations(forum_tables(spark, tables_dir))


def store_if_valid(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Validate every constraint, then store the tables and the five reports.

    Nothing is written unless all constraints hold; otherwise the summary is
    stored under ``root`` and :class:`ConstraintViolation` is raised naming
    the broken constraints.
    """
    summary = I.load_summary(tables)
    summary.write.parquet(f"{root}/summary")
    stored = spark.read.parquet(f"{root}/summary")
    if stored.where(F.col("n_violations") > 0).limit(1).count():
        counts = I.constraint_violations(tables).where(F.col("n_violations") > 0)
        broken = [r["constraint_name"] for r in counts.select("constraint_name").collect()]
        raise ConstraintViolation(broken, stored)
    for name in SCHEMA.load_order:
        materialize_table(tables[name], f"forum_{name}", root)
    refresh_reports(spark, tables, root)
    return stored


def validated_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The relational batch: per table, rows read and rows breaking a constraint.

    When a constraint is broken the job ends with :class:`ConstraintViolation`,
    which names the broken constraints and carries the summary; nothing but the
    summary is written.
    """
    return store_if_valid(spark, forum_tables(spark, tables_dir), fresh_dir(spark, "validated_load"))


def load_with_quarantine(spark: SparkSession, tables_dir: str, root: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """``(accepted, stored)``: rows that satisfy every constraint, and all distinct rows with ``_status``.

    Tables are processed parents first; a child's references are checked
    against the *accepted* parent rows, so rejecting a submission also
    rejects its comments.  Each table is written once, split by status, and
    the accepted part of that stored table feeds its children.
    """
    tables = forum_tables(spark, tables_dir)
    accepted, all_rows = {}, {}
    for name in SCHEMA.load_order:
        status = I.quarantine_status(tables[name], name, accepted)
        status.write.partitionBy("_status").parquet(f"{root}/{name}")
        all_rows[name] = spark.read.schema(status.schema).parquet(f"{root}/{name}")
        accepted[name] = all_rows[name].where(F.col("_status") == "accepted").drop("_status")
    return accepted, all_rows


def quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep only rows that satisfy every constraint; set the rest aside. Returns rows per table and status."""
    _, stored = load_with_quarantine(spark, tables_dir, fresh_dir(spark, "quarantine_load"))
    return _union([rows.groupBy(F.col("_status").alias("status")).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "status", "n_rows") for name, rows in stored.items()])


def community_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, answers and answering times per community, from rows that satisfy every constraint.

    Stores the accepted rows of each table, the rejected ones as ``rejected`` with
    table, key and reason, and the report.
    """
    root = fresh_dir(spark, "community_health")
    accepted, stored = load_with_quarantine(spark, tables_dir, root)
    _union([rows.where("_status <> 'accepted'").select(
        F.lit(name).alias("table_name"), F.col(SCHEMA.keys[name]).alias("key_value"), F.col("_status").alias("reason"))
        for name, rows in stored.items()]).write.parquet(f"{root}/rejected")
    report = community_health(accepted["subreddits"], accepted["submissions"], accepted["comments"])
    report.write.parquet(f"{root}/report")
    return spark.read.parquet(f"{root}/report")


def delete_restrict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete the authors without a creation time, unless anything refers to them."""
    t = forum_tables(spark, tables_dir)
    batch = t["authors"].where(F.col("created_utc").isNull())
    report, new_authors = I.delete_restrict(
        t["authors"], {"submissions": t["submissions"], "comments": t["comments"]}, batch)
    root = fresh_dir(spark, "delete_restrict")
    report.write.parquet(f"{root}/report")
    stored = spark.read.parquet(f"{root}/report")
    if stored.where(~F.col("deleted")).limit(1).count() == 0 and stored.limit(1).count():
        new_authors.write.parquet(f"{root}/authors")
    return stored.select("author_id", "n_submissions", "n_comments", "deleted")


def subreddit_delete_restrict(spark: SparkSession, tables_dir: str, fewest: int = 100) -> DataFrame:
    """Delete the communities with under ``fewest`` subscribers, unless a submission refers to any of them."""
    communities, submissions = (read_table(spark, tables_dir, t) for t in ("subreddits", "submissions"))
    report, left = I.delete_restrict(communities, {"submissions": submissions},
                                     communities.where(F.col("subscribers") < fewest), key="subreddit_id")
    root = fresh_dir(spark, "subreddit_delete_restrict")
    report.write.parquet(f"{root}/report")
    stored = spark.read.parquet(f"{root}/report")
    if not stored.where("deleted").isEmpty():
        left.write.parquet(f"{root}/subreddits")
    return stored.select("subreddit_id", "n_submissions", "deleted")


def delete_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete submissions with a negative score and every comment on them."""
    t = forum_tables(spark, tables_dir)
    batch = t["submissions"].where(F.col("score") < 0)
    deleted, subs, coms = I.delete_cascade(t["submissions"], t["comments"], batch,
                                           "submission_id", "comment_id")
    root = fresh_dir(spark, "delete_cascade")
    subs.write.parquet(f"{root}/submissions")
    coms.write.parquet(f"{root}/comments")
    return deleted


ID_SHIFT = 1_000_000_000_000_000


def update_key_cascade(spark: SparkSession, tables_dir: str, shift: int = ID_SHIFT) -> DataFrame:
    """Move the ids of authors without a creation time by ``shift``, with every
    submission and comment that refers to them."""
    t = forum_tables(spark, tables_dir)
    mapping = t["authors"].where(F.col("created_utc").isNull()).select(
        F.col("author_id").alias("old"), (F.col("author_id") + F.lit(shift)).alias("new"))
    changes, new_tables, clash = I.update_key_cascade(
        t, mapping, "authors", "author_id", {"submissions": "submission_id", "comments": "comment_id"})
    root = fresh_dir(spark, "update_key_cascade")
    changes.withColumn("_clash", clash).write.parquet(f"{root}/changes")
    stored = spark.read.parquet(f"{root}/changes")
    if stored.where(F.col("_clash") > 0).limit(1).count():
        raise ValueError("new author ids are taken or not one to one; change refused")
    for name in ("authors", "submissions", "comments"):
        new_tables[name].write.parquet(f"{root}/{name}")
    return stored.drop("_clash")


_KEYS = SCHEMA.keys

PRIMARY_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k} AS key_value, CAST(count(*) AS BIGINT) AS n_rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1" for t, k in _KEYS.items())

NOT_NULL_SQL = "\nUNION ALL ".join(
    f"SELECT '{c.table}' AS table_name, CAST({_KEYS[c.table]} AS BIGINT) AS key_value, "
    f"'{c.columns[0]}' AS column_name FROM {c.table} WHERE {c.columns[0]} IS NULL"
    for c in SCHEMA.constraints if c.kind == "nn")

FOREIGN_KEY_SQL = "\nUNION ALL ".join(
    f"SELECT '{c.name}' AS constraint_name, {_KEYS[c.table]} AS child_key, {c.columns[0]} AS ref_value "
    f"FROM {c.table} WHERE {c.columns[0]} IS NOT NULL AND {c.columns[0]} NOT IN "
    f"(SELECT {c.parent_column} FROM {c.parent} WHERE {c.parent_column} IS NOT NULL)"
    for c in SCHEMA.constraints if c.kind == "fk")


def _broken_sql(c: I.Constraint) -> str:
    return "(" + " OR ".join(f"coalesce({col} < 0, FALSE)" for col in c.columns) + ")"


ROW_RULES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c.table}' AS table_name, CAST({_KEYS[c.table]} AS BIGINT) AS key_value, "
    f"'{c.name}' AS constraint_name FROM {c.table} WHERE {_broken_sql(c)}"
    for c in SCHEMA.constraints if c.kind == "chk")


def _violation_count_sql(c: I.Constraint) -> str:
    k = _KEYS[c.table]
    if c.kind == "pk":
        cond = (f"{k} IS NULL OR {k} IN (SELECT {k} FROM {c.table} GROUP BY {k} "
                f"HAVING count(*) > 1)")
    elif c.kind == "nn":
        cond = f"{c.columns[0]} IS NULL"
    elif c.kind == "fk":
        cond = (f"{c.columns[0]} IS NOT NULL AND {c.columns[0]} NOT IN (SELECT {c.parent_column} "
                f"FROM {c.parent} WHERE {c.parent_column} IS NOT NULL)")
    else:
        cond = _broken_sql(c)
    return cond


CONSTRAINT_VIOLATIONS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c.name}' AS constraint_name, '{c.table}' AS table_name, "
    f"CAST(count(*) FILTER (WHERE {_violation_count_sql(c)}) AS BIGINT) AS n_violations FROM {c.table}"
    for c in SCHEMA.constraints)

LOAD_SUMMARY_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE "
    + " OR ".join(f"({_violation_count_sql(c)})" for c in SCHEMA.of(t))
    + f") AS BIGINT) AS n_violations FROM {t}" for t in SCHEMA.load_order)

DELETE_RESTRICT_SQL = """WITH b AS (SELECT DISTINCT author_id FROM authors WHERE created_utc IS NULL),
r AS (SELECT b.author_id,
  CAST((SELECT count(*) FROM submissions s WHERE s.author_id = b.author_id) AS BIGINT) AS n_submissions,
  CAST((SELECT count(*) FROM comments c WHERE c.author_id = b.author_id) AS BIGINT) AS n_comments FROM b)
SELECT *, (SELECT count(*) FROM r WHERE n_submissions + n_comments > 0) = 0 AS deleted FROM r"""

SUBREDDIT_DELETE_RESTRICT_SQL = """WITH b AS (SELECT DISTINCT subreddit_id FROM subreddits WHERE subscribers < 100),
r AS (SELECT b.subreddit_id, CAST((SELECT count(*) FROM submissions s WHERE s.subreddit_id = b.subreddit_id) AS BIGINT)
  AS n_submissions FROM b)
SELECT *, (SELECT count(*) FROM r WHERE n_submissions > 0) = 0 AS deleted FROM r"""

DELETE_CASCADE_SQL = """WITH b AS (SELECT DISTINCT submission_id FROM submissions WHERE score < 0)
SELECT 'submissions' AS table_name, submission_id AS key_value FROM submissions
  WHERE submission_id IN (SELECT submission_id FROM b)
UNION ALL SELECT 'comments', comment_id FROM comments WHERE submission_id IN (SELECT submission_id FROM b)"""

UPDATE_KEY_CASCADE_SQL = f"""WITH m AS (SELECT DISTINCT author_id AS old, author_id + {ID_SHIFT} AS new
  FROM authors WHERE created_utc IS NULL)
SELECT 'authors' AS table_name, m.new AS key_value, m.old AS old_author_id, m.new AS new_author_id
  FROM authors a JOIN m ON a.author_id = m.old
UNION ALL SELECT 'submissions', s.submission_id, m.old, m.new FROM submissions s JOIN m ON s.author_id = m.old
UNION ALL SELECT 'comments', c.comment_id, m.old, m.new FROM comments c JOIN m ON c.author_id = m.old"""


def _quarantine_ctes() -> str:
    """CTEs ``<table>_q``: the distinct rows of each table with their status."""
    ctes = []
    for t in SCHEMA.load_order:
        k = _KEYS[t]
        nn = " OR ".join(f"{c.columns[0]} IS NULL" for c in SCHEMA.of(t, "nn")) or "FALSE"
        chk = " OR ".join(_broken_sql(c) for c in SCHEMA.of(t, "chk")) or "FALSE"
        orphan = " OR ".join(
            f"({c.columns[0]} IS NOT NULL AND {c.columns[0]} NOT IN (SELECT {c.parent_column} "
            f"FROM {c.parent}_q WHERE status = 'accepted'))" for c in SCHEMA.of(t, "fk")) or "FALSE"
        ctes.append(
            f"{t}_d AS (SELECT DISTINCT * FROM {t}),\n{t}_q AS (SELECT *, CASE WHEN {k} IS NULL OR "
            f"{k} IN (SELECT {k} FROM {t}_d GROUP BY {k} HAVING count(*) > 1) THEN 'duplicate_key' "
            f"WHEN {nn} THEN 'not_null' WHEN {chk} THEN 'check' WHEN {orphan} THEN 'orphan' "
            f"ELSE 'accepted' END AS status FROM {t}_d)")
    return "WITH " + ",\n".join(ctes)


QUARANTINE_COUNTS_SQL = _quarantine_ctes() + "\n" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, status, CAST(count(*) AS BIGINT) AS n_rows FROM {t}_q GROUP BY status"
    for t in SCHEMA.load_order)

COMMUNITY_HEALTH_SQL = f"""{_quarantine_ctes()},
s AS (SELECT * FROM submissions_q WHERE status = 'accepted'),
c AS (SELECT * FROM comments_q WHERE status = 'accepted'),
f AS (SELECT s.subreddit_id, s.submission_id, count(c.comment_id) AS n,
  date_diff('microsecond', any_value(s.created_utc), min(c.created_utc)) / 60000000.0 AS minutes
  FROM s LEFT JOIN c ON c.submission_id = s.submission_id GROUP BY ALL)
SELECT r.subreddit_id, r.display_name, CAST(count(f.submission_id) AS BIGINT) AS submissions,
  CAST(coalesce(sum(f.n), 0) AS BIGINT) AS comments,
  CAST((SELECT count(DISTINCT c.author_id) FROM c JOIN s ON s.submission_id = c.submission_id
    WHERE s.subreddit_id = r.subreddit_id) AS BIGINT) AS commenters,
  CAST(count(*) FILTER (WHERE f.n = 0) AS BIGINT) AS unanswered, median(f.minutes) AS median_first_reply_minutes
FROM subreddits_q r LEFT JOIN f ON f.subreddit_id = r.subreddit_id WHERE r.status = 'accepted' GROUP BY ALL"""
