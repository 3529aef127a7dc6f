"""URL filter: host and path rules first, boosted trees on lexical features for the rest.

URLs that a rule covers are the labelled examples.  Gradient-boosted trees
learn from their length, depth, digit share, entropy, parameters and how often
their host's ending is blocked, and judge the URLs that no rule covers.

Defined results for odd rows: NULL URLs and those without ``://`` have an empty
host and path and are judged by the trees like any other; repeated rows get
equal verdicts; with examples of only one verdict, that verdict is given.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import stored
from tessera.operators.layout import broadcast_if_small

BLOCK, ALLOW = "block", "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# The characters over which the entropy of a URL is taken.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-_./?=&%#:"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, under paths that start with ``path``."""
    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


RULES = (UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/"),
         UrlRule(BLOCK, "example.com", "/de/"), UrlRule(ALLOW, "org", "/fr/"))


def with_address(pages: DataFrame) -> DataFrame:
    """``pages`` with ``host`` (A-Z in lower case) and ``path`` of ``url``."""
    parts = r"^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract("url", f"(?s){parts}", i), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), UPPER, LOWER), "path": part(2)})


def ruled(rules: tuple[UrlRule, ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, as text, and its verdict; else NULL."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = (((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}"))
                & F.col("path").startswith(r.path))
        rule, verdict = F.when(fits, r.text).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return rule, verdict


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """What can be counted in a URL without opening it."""
    text, number = F.lower(F.coalesce(url, F.lit(""))), lambda c: c.cast("double")
    length = F.length(text)
    share = lambda found: F.when(length > 0, found / length).otherwise(0.0)
    times = lambda c: length - F.length(F.replace(text, c, F.lit("")))
    shares = F.transform(F.array(*map(F.lit, SYMBOLS)), lambda c: share(times(c)))
    entropy = F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))
    return {
        "length": number(length),
        "host_length": number(F.length(host)),
        "host_labels": number(F.size(F.split(host, r"\."))),
        "depth": number(F.length(path) - F.length(F.translate(path, "/", ""))),
        "digit_share": share(length - F.length(F.translate(text, "0123456789", ""))),
        "entropy": entropy,
        "parameters": number(times(F.lit("="))),
        "hyphens": number(F.length(host) - F.length(F.translate(host, "-", ""))),
        "secure": number(text.startswith("https://").cast("int")),
        "fragment": number(text.contains("#").cast("int")),
    }


def judged(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES, key: str = "page_id",
           max_examples: int = 20_000, trees: int = 10) -> DataFrame:
    """``key, host, path, rule, verdict, score`` for each page.

    Statistics of host endings come from all ruled URLs.  The trees learn from
    at most ``max_examples`` of them, drawn by a hash of the URL; ``score`` is
    their probability that a URL should be blocked, NULL where a rule decides.
    """
    rule, verdict = ruled(rules)
    urls = with_address(pages.select(key, "url")).withColumns({
        "rule": rule, "_verdict": verdict, "_ending": F.substring_index("host", ".", -1)})
    blocked = (F.col("_verdict") == BLOCK).cast("double")
    endings = stored(urls.where(F.col("_verdict").isNotNull()).groupBy("_ending").agg(
        ((F.sum(blocked) + 1) / (F.count(F.lit(1)) + 2)).alias("_blocked")), "url-endings")
    lexical = lexical_features(F.col("url"), F.col("host"), F.col("path"))
    urls = (urls.join(broadcast_if_small(endings), "_ending", "left")
            .withColumns({f"_{name}": value for name, value in lexical.items()})
            .fillna(0.5, ["_blocked"]))
    features = VectorAssembler(inputCols=[f"_{name}" for name in lexical] + ["_blocked"],
                               outputCol="_features")
    examples = stored(urls.where(F.col("_verdict").isNotNull())
                      .orderBy(F.xxhash64("url", key)).limit(max_examples)
                      .select(*features.getInputCols(), blocked.alias("_label")), "url-examples")
    labels = [r["_label"] for r in examples.select("_label").distinct().collect()]
    if len(labels) < 2:
        guess = F.lit(labels[0] if labels else 0.0)
        scored = urls.withColumn("_score", guess)
    else:
        model = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=trees, maxDepth=4,
                              seed=3).fit(features.transform(examples))
        scored = model.transform(features.transform(urls)).withColumn(
            "_score", vector_to_array("probability")[1])
    judgement = F.when(F.col("_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.select(key, "host", "path", "rule",
                         F.coalesce("_verdict", judgement).alias("verdict"),
                         F.when(F.col("_verdict").isNull(), F.col("_score")).alias("score"))
