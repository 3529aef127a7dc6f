"""Declared constraints of the forum tables, enforced as whole-table jobs.

A row store checks constraints row by row as it writes.  Here each kind of
constraint is one set-based job over a whole table: primary keys by a
grouping on the key, NOT NULL and row checks by one projection pass, foreign
keys by an anti-join with the parent's keys.  Deletes and key changes return
new versions of the tables rather than editing files in place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.layout import broadcast_if_small


@dataclass(frozen=True)
class Constraint:
    name: str
    table: str
    kind: str  # "pk", "nn", "fk" or "chk"
    columns: tuple[str, ...]
    parent: str | None = None
    parent_column: str | None = None


@dataclass(frozen=True)
class Schema:
    keys: dict[str, str]
    constraints: tuple[Constraint, ...] = field(default_factory=tuple)
    load_order: tuple[str, ...] = ()

    def of(self, table: str, kind: str | None = None) -> list[Constraint]:
        return [c for c in self.constraints if c.table == table and (kind is None or c.kind == kind)]


FORUM = Schema(
    keys={"authors": "author_id", "subreddits": "subreddit_id",
          "submissions": "submission_id", "comments": "comment_id"},
    constraints=(
        Constraint("pk_authors", "authors", "pk", ("author_id",)),
        Constraint("pk_subreddits", "subreddits", "pk", ("subreddit_id",)),
        Constraint("pk_submissions", "submissions", "pk", ("submission_id",)),
        Constraint("pk_comments", "comments", "pk", ("comment_id",)),
        Constraint("nn_authors_author_name", "authors", "nn", ("author_name",)),
        Constraint("nn_subreddits_display_name", "subreddits", "nn", ("display_name",)),
        Constraint("nn_submissions_author_id", "submissions", "nn", ("author_id",)),
        Constraint("nn_submissions_subreddit_id", "submissions", "nn", ("subreddit_id",)),
        Constraint("nn_comments_submission_id", "comments", "nn", ("submission_id",)),
        Constraint("nn_comments_author_id", "comments", "nn", ("author_id",)),
        Constraint("fk_submissions_author", "submissions", "fk", ("author_id",), "authors", "author_id"),
        Constraint("fk_submissions_subreddit", "submissions", "fk", ("subreddit_id",),
                   "subreddits", "subreddit_id"),
        Constraint("fk_comments_submission", "comments", "fk", ("submission_id",),
                   "submissions", "submission_id"),
        Constraint("fk_comments_author", "comments", "fk", ("author_id",), "authors", "author_id"),
        Constraint("chk_subscribers_nonnegative", "subreddits", "chk", ("subscribers",)),
        Constraint("chk_submission_counts_nonnegative", "submissions", "chk",
                   ("score", "num_comments")),
        Constraint("chk_comment_score_nonnegative", "comments", "chk", ("score",)),
    ),
    load_order=("authors", "subreddits", "submissions", "comments"),
)


def rule_broken(c: Constraint) -> Column:
    """True where a row breaks check ``c`` (each column must be NULL or >= 0)."""
    broken = F.lit(False)
    for col in c.columns:
        broken = broken | F.coalesce(F.col(col) < 0, F.lit(False))
    return broken


def check_primary_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """``(table_name, key_value, n_rows)`` for NULL keys and keys on several rows."""
    counts = df.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1)).select(
        F.lit(table).alias("table_name"), "key_value", "n_rows")


def _flags(df: DataFrame, table: str, key: str, named: list[tuple[str, Column]],
           label: str) -> DataFrame:
    if not named:
        return df.sparkSession.createDataFrame(
            [], f"table_name string, key_value bigint, {label} string")
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in named]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("bigint").alias("key_value"),
                     F.explode(found).alias(label))


def check_not_null(df: DataFrame, table: str, key: str, columns: list[str]) -> DataFrame:
    """``(table_name, key_value, column_name)`` per row and required column holding NULL."""
    return _flags(df, table, key, [(c, F.col(c).isNull()) for c in columns], "column_name")


def check_row_rules(df: DataFrame, table: str, key: str, rules: list[Constraint]) -> DataFrame:
    """``(table_name, key_value, constraint_name)`` per row and broken check."""
    return _flags(df, table, key, [(r.name, rule_broken(r)) for r in rules], "constraint_name")


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows with a non-NULL reference that no parent row carries."""
    keys = broadcast_if_small(parent.select(F.col(parent_column).alias("_ref")).distinct())
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("_ref"),
                                                        "left_anti")


def check_foreign_key(child: DataFrame, parent: DataFrame, c: Constraint, key: str) -> DataFrame:
    """``(constraint_name, child_key, ref_value)`` per orphan child row."""
    column = c.columns[0]
    return orphans(child, column, parent, c.parent_column).select(
        F.lit(c.name).alias("constraint_name"), F.col(key).alias("child_key"),
        F.col(column).alias("ref_value"))


def rows_with_broken_key(df: DataFrame, key: str) -> DataFrame:
    """One number: the rows whose key is NULL or carried by several rows.  Only counts per key are shuffled."""
    counts = df.groupBy(key).agg(F.count("*").alias("n"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("n"))


def violation_flags(tables: dict[str, DataFrame], table: str, schema: Schema = FORUM, keys: bool = True) -> DataFrame:
    """The rows of ``table`` with one boolean column per constraint of the table.

    Without ``keys``, primary keys are left out, and rows aren't joined with the counts of their key.
    """
    key = schema.keys[table]
    flagged = tables[table]
    cols = {}
    if keys:
        counts = flagged.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        flagged = flagged.join(counts, flagged[key].eqNullSafe(counts["_k"]), "left").drop("_k")
        for c in schema.of(table, "pk"):
            cols[c.name] = F.col(key).isNull() | (F.col("_n") > 1)
    for c in schema.of(table, "nn"):
        cols[c.name] = F.col(c.columns[0]).isNull()
    for c in schema.of(table, "chk"):
        cols[c.name] = rule_broken(c)
    flagged = flagged.withColumns(cols).drop("_n")
    for i, c in enumerate(schema.of(table, "fk")):
        ref = f"_p{i}"
        parents = broadcast_if_small(tables[c.parent].select(F.col(c.parent_column).alias(ref)).distinct())
        flagged = flagged.join(parents, F.col(c.columns[0]) == F.col(ref), "left").withColumn(
            c.name, F.col(c.columns[0]).isNotNull() & F.col(ref).isNull()).drop(ref)
    return flagged


def constraint_violations(tables: dict[str, DataFrame], schema: Schema = FORUM) -> DataFrame:
    """``(constraint_name, table_name, n_violations)``: rows breaking each
    declared constraint, zero counts included."""
    parts = []
    for table in schema.load_order:
        primary = {c.name for c in schema.of(table, "pk")}
        names = [c.name for c in schema.of(table)]
        flagged = violation_flags(tables, table, schema, keys=False)
        counts = flagged.agg(*[F.count_if(F.col(n)).alias(n) for n in names if n not in primary], F.count("*").alias("_rows"))
        broken = rows_with_broken_key(tables[table], schema.keys[table]).scalar()
        counts = counts.withColumns({n: broken for n in primary})
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(n).alias("constraint_name"), F.lit(table).alias("table_name"),
                     F.col(n).cast("bigint").alias("n_violations")) for n in names])).alias("v")
        ).select("v.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_summary(tables: dict[str, DataFrame], schema: Schema = FORUM) -> DataFrame:
    """``(table_name, n_rows, n_violations)``: rows read, and rows breaking at
    least one constraint of the table."""
    parts = []
    for table in schema.load_order:
        flagged = violation_flags(tables, table, schema)
        any_broken = F.lit(False)
        for c in schema.of(table):
            any_broken = any_broken | F.col(c.name)
        parts.append(flagged.agg(F.count(F.lit(1)).alias("n_rows"),
                                 F.count_if(any_broken).alias("n_violations")).select(
            F.lit(table).alias("table_name"), "n_rows", "n_violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_status(df: DataFrame, table: str, accepted_parents: dict[str, DataFrame],
                      schema: Schema = FORUM) -> DataFrame:
    """The distinct rows of ``table`` with ``_status``: ``duplicate_key``,
    ``not_null``, ``check``, ``orphan`` (against accepted parent rows) or
    ``accepted``, the first that applies."""
    key = schema.keys[table]
    rows = df.distinct()
    counts = rows.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.join(counts, rows[key].eqNullSafe(counts["_k"]), "left").drop("_k")
    orphan = F.lit(False)
    for i, c in enumerate(schema.of(table, "fk")):
        ref = f"_p{i}"
        keys = broadcast_if_small(accepted_parents[c.parent].select(
            F.col(c.parent_column).alias(ref)).distinct())
        rows = rows.join(keys, F.col(c.columns[0]) == F.col(ref), "left")
        orphan = orphan | (F.col(c.columns[0]).isNotNull() & F.col(ref).isNull())
    not_null = F.lit(False)
    for c in schema.of(table, "nn"):
        not_null = not_null | F.col(c.columns[0]).isNull()
    check = F.lit(False)
    for c in schema.of(table, "chk"):
        check = check | rule_broken(c)
    status = (F.when(F.col(key).isNull() | (F.col("_n") > 1), "duplicate_key")
              .when(not_null, "not_null").when(check, "check").when(orphan, "orphan")
              .otherwise("accepted"))
    return rows.withColumn("_status", status).select(*df.columns, "_status")


def delete_restrict(parents: DataFrame, referrers: dict[str, DataFrame], batch: DataFrame,
                    key: str = "author_id") -> tuple[DataFrame, DataFrame]:
    """Plan the deletion of the parent rows whose ``key`` is in ``batch``.

    Returns ``(report, new_parents)``: per batch id its references in each
    referring table and ``deleted``, true on every row only when no batch id
    has any reference; and the parents without the batch rows, which applies
    only when ``deleted`` is true.
    """
    ids = batch.select(key).distinct()
    report = ids
    for name, df in referrers.items():
        n = df.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias(f"n_{name}"))
        report = report.join(n, key, "left").withColumn(
            f"n_{name}", F.coalesce(F.col(f"n_{name}"), F.lit(0)).cast("bigint"))
    refs = sum((F.col(f"n_{name}") for name in referrers), F.lit(0))
    blocked = report.agg(F.count_if(refs > 0)).scalar()
    report = report.withColumn("deleted", blocked == 0)
    return report, parents.join(broadcast_if_small(ids), key, "left_anti")


def delete_cascade(parent: DataFrame, child: DataFrame, batch: DataFrame, key: str,
                   child_key: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Delete parent rows with a batch key and every child row that refers to them.

    Returns ``(deleted, new_parent, new_child)``; ``deleted`` lists
    ``(table_name, key_value)`` of every removed row, repeats included.
    """
    ids = broadcast_if_small(batch.select(key).distinct())
    gone_parent = parent.join(ids, key, "left_semi")
    gone_child = child.join(ids, key, "left_semi")
    deleted = (gone_parent.select(F.lit("submissions").alias("table_name"),
                                  F.col(key).alias("key_value"))
               .unionByName(gone_child.select(F.lit("comments").alias("table_name"),
                                              F.col(child_key).alias("key_value"))))
    return deleted, parent.join(ids, key, "left_anti"), child.join(ids, key, "left_anti")


def update_key_cascade(tables: dict[str, DataFrame], mapping: DataFrame, parent: str,
                       key: str, referrers: dict[str, str]) -> tuple[DataFrame, dict[str, DataFrame], Column]:
    """Change parent keys by ``mapping`` ``(old, new)`` and carry the change into
    every referring table.

    Returns ``(changes, new_tables, clash)``: one ``(table_name, key_value,
    old_<key>, new_<key>)`` row per changed row; the updated tables; and a
    scalar that counts new keys already used by a parent row, old keys with
    several new ones and new keys with several old ones, which must be 0 for the
    change to apply.
    """
    m = broadcast_if_small(mapping.select("old", "new").distinct())
    clash = (tables[parent].select(F.col(key).alias("new")).join(m.select("new"), "new", "left_semi")
             .agg(F.count(F.lit(1))).scalar())
    for side in ("old", "new"):
        clash = clash + m.groupBy(side).count().agg(F.count_if(F.col("count") > 1)).scalar()
    changes = []
    new_tables = dict(tables)
    for table, pk in {parent: key, **referrers}.items():
        df = tables[table]
        joined = df.join(m, df[key] == m["old"], "left")
        changed = joined.where(F.col("old").isNotNull())
        own_key = F.col("new") if table == parent else F.col(pk)
        changes.append(changed.select(F.lit(table).alias("table_name"),
                                      own_key.alias("key_value"),
                                      F.col("old").alias(f"old_{key}"), F.col("new").alias(f"new_{key}")))
        new_tables[table] = joined.withColumn(key, F.coalesce(F.col("new"), F.col(key))).select(
            *df.columns)
    out = changes[0]
    for c in changes[1:]:
        out = out.unionByName(c)
    return out, new_tables, clash
