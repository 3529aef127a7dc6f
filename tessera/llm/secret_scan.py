"""Secret scanning over an incremental ledger of text blobs.

Texts are addressed by their content.  The ledger remembers which blob has been
scanned under which version of the rules, so a scan looks only at pairs of blob
and rule version that it has not seen, whatever number of paths, versions or
copies holds the blob.  Findings are then joined back to every path.

Everything is built-in SQL: the text between matches gives their positions.

Defined results for odd rows: NULL texts are empty; repeated rows each get
their findings; texts without findings get an empty list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.operators.layout import broadcast_if_small


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose matches count when ``group`` is at least ``least`` characters long."""
    kind: str
    pattern: str
    group: int
    least: int


# What common credentials look like, in the order in which kinds are listed.
BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", 2, 12),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", r"[0-9a-f]{16,}", 0, 16),
)
# Private keys in text form, on top of the base rules: up to their last line, or to the end of the text without one.
KEY_BLOCK = SecretRule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----(?s:.*?)"
                              r"(?:-----END [A-Z ]*PRIVATE KEY[A-Z ]*-----|\z)", 0, 1)
RULES = (*BASE_RULES, KEY_BLOCK)
RULES_VERSION = "2"


def _matches(text: Column, rule: SecretRule) -> Column:
    """For every match: characters since the match before, its length, and the judged length."""
    pattern = F.lit(rule.pattern)
    length = lambda parts: F.transform(parts, F.length)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    gaps = F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(whole))
    found = F.arrays_zip(length(gaps).alias("gap"), length(whole).alias("size"), length(judged).alias("judged"))
    return F.when(text.rlike(rule.pattern), found)


def findings_of(blobs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``blob, place, kind, start, stop`` of all counting matches, in characters.

    A match starts after all gaps up to it and all matches before it.  Matches
    that are too short hide what they cover, but are not returned.
    """
    per_rule = F.array(*[F.struct(F.lit(i).alias("place"), F.lit(r.kind).alias("kind"),
                                  F.lit(r.least).alias("least"), _matches(F.col("text"), r).alias("found"))
                         for i, r in enumerate(rules)])
    hits = (blobs.select("blob", F.explode(F.filter(per_rule, lambda r: r["found"].isNotNull())).alias("r"))
            .select("blob", "r.place", "r.kind", "r.least", F.posexplode("r.found").alias("i", "m")))
    before = Window.partitionBy("blob", "place").orderBy("i")
    stop = F.sum(F.col("m.gap") + F.col("m.size")).over(before)
    return (hits.withColumn("stop", stop).where("m.judged >= least")
            .select("blob", "place", "kind", (F.col("stop") - F.col("m.size")).alias("start"), "stop"))


class BlobLedger:
    """Which blobs were scanned under which rule version, and what was found.

    Lives in two Parquet tables under ``folder`` that are only appended to.
    Findings are written first, so a run that is cut short scans its blobs
    again, and findings written twice are read once.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        text, number = "CAST(id AS STRING) AS {}".format, "id AS {}".format
        scanned = [text("blob"), text("version")]
        for table, columns in (("scanned", scanned), ("findings", [
                *scanned, "CAST(id AS INT) AS place", text("kind"), number("start"), number("stop")])):
            spark.range(0).selectExpr(*columns).write.mode("append").parquet(f"{self.folder}/{table}")

    def read(self, table: str, version: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.folder}/{table}")
        return rows.where(F.col("version") == version).drop("version").distinct()

    def unseen(self, texts: DataFrame, blobs: DataFrame, version: str) -> DataFrame:
        """One row of ``texts`` for each blob that this version has not seen.

        ``blobs`` counts the rows of each blob.  Only copies are brought together,
        to keep one of them; all other texts stay where they are read.
        """
        copied = broadcast_if_small(blobs.where("count > 1").select("blob"))
        new = texts.join(self.read("scanned", version), "blob", "left_anti")
        return new.join(copied, "blob", "left_anti").unionByName(
            new.join(copied, "blob", "left_semi").dropDuplicates(["blob"]))

    def scan(self, texts: DataFrame, rules: tuple[SecretRule, ...], version: str) -> None:
        """Scan the blobs of ``texts`` (``blob, text``) that this version has not seen."""
        blobs = stored(texts.groupBy("blob").count(), "secrets-blobs")
        found = findings_of(self.unseen(texts, blobs, version), rules).withColumn("version", F.lit(version))
        found.write.mode("append").parquet(f"{self.folder}/findings")
        (blobs.select("blob").join(self.read("scanned", version), "blob", "left_anti")
         .withColumn("version", F.lit(version)).write.mode("append").parquet(f"{self.folder}/scanned"))


def with_secrets(versions: DataFrame, ledger: BlobLedger, rules: tuple[SecretRule, ...] = RULES,
                 version: str = RULES_VERSION) -> DataFrame:
    """``versions`` with ``secrets``: the spans found in each text, by start and kind.

    ``versions`` has a row per path and historical version, its content in
    ``text``.
    """
    blob = F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)
    ledger.scan(versions.select(blob.alias("blob"), F.coalesce("text", F.lit("")).alias("text")), rules, version)
    span = F.struct("start", "place", "kind", "stop")
    found = ledger.read("findings", version).groupBy(F.col("blob").alias("_blob")).agg(
        F.sort_array(F.collect_list(span)).alias("_secrets"))
    joined = versions.withColumn("_blob", blob).join(broadcast_if_small(found), "_blob", "left")
    nothing = F.array().cast("array<struct<start: bigint, place: int, kind: string, stop: bigint>>")
    return joined.withColumn("secrets", F.coalesce("_secrets", nothing)).drop("_blob", "_secrets")


def span_text(secrets: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def redacted(text: Column, secrets: Column) -> Column:
    """``text`` with every span replaced by ``[secret]``; overlapping spans become one."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    done = F.aggregate(secrets, state, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["stop"]).alias("at"),
        F.when(s["start"] < acc["at"], acc["out"]).otherwise(F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit("[secret]"))).alias("out")))
    return F.when(F.size(secrets) == 0, text).otherwise(
        F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
