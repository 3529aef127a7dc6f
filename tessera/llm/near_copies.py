"""Exact n-gram Jaccard join of documents through a token-group matrix.

Two documents link when the Jaccard similarity of their sets of word n-grams
reaches a threshold.  All pairs are found, but only documents in groups that can
hold a link are ever compared:

1. Documents with equal sets become one class.
2. The hash range is cut into parts, and a document's n-grams in one part make
   one composite token.  Linked sets differ in so few n-grams that with enough
   parts at least one part is the same in both, so linked documents share a
   composite token.  Number and borders of the parts depend on the set's size.
   There are more parts than that needs, so linked documents share several tokens
   and each may leave out its most widespread ones: those that lie within a passage
   common to many otherwise different documents.
3. A document's home is the smallest document with which it shares most tokens.
   Each document is compared with its home alone, and those that link with theirs
   form trees, so a large family costs one comparison per member.
4. Documents are sorted by tree and home and cut into groups of bounded size.
   The matrix lists which composite tokens occur in which group; a document opens
   a group only if a document of another tree there has one of its tokens.
5. Bitmaps of n-grams first bound what a document can share with the members of
   an opened group.  Only for documents that pass are whole sets brought together,
   where the union of the group's n-grams bounds the overlap once more before
   members are compared exactly.
6. Links join documents into components.  Of the links within an opened pair only
   those that join something new are returned.

Defined results for odd rows: documents without words, with empty or NULL text
have no n-grams and link with nothing; with fewer words than n, all words make
one n-gram; rows with one id are one document.  N-grams are compared by 64-bit
hashes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tessera.llm.store import in_short_batches, stored
from tessera.operators.graph import connected_components
from tessera.operators.layout import broadcast_if_small

GROUP_TOKENS = 100_000
REDEALS = 3


class WordHashes(dict):
    """64-bit hash of each word; remembers up to ``room`` words."""

    def __init__(self, room: int = 100_000):
        super().__init__()
        self.room = room

    def __missing__(self, word: bytes) -> int:
        h = xxhash.xxh3_64_intdigest(word)
        if len(self) < self.room and len(word) <= 64:
            self[word] = h
        return h


@lru_cache(maxsize=1)
def word_hashes() -> WordHashes:
    return WordHashes()


def mixed(h: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    h = (h + np.uint64(salt * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def ngram_set(text: bytes, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of UTF-8 ``text``.

    Letters A-Z count as lower case; words are separated by ASCII white space.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    h = np.fromiter(map(word_hashes().__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(n, len(h))
    out = np.full(len(h) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + h[i:len(h) - width + 1 + i]
    return np.unique(mixed(out))


@lru_cache(maxsize=16)
def size_classes(percent: int, most: int) -> np.ndarray:
    """Smallest set size of each class; linked sets lie in the same class or in neighbours."""
    starts = [1]
    while starts[-1] <= most:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array([*starts, starts[-1] * 100 // percent + 1])


@lru_cache(maxsize=4096)
def parts_of_class(percent: int, smallest: int, beyond: int) -> tuple[np.ndarray, int] | None:
    """Borders of the parts for a size class, and how many empty parts a set may ignore.

    Linked sets of fewer than ``beyond`` n-grams differ in at most ``differ`` of
    them, so of ``differ + 1 + spare`` parts more than ``spare`` are the same.
    A quarter more parts than differences leaves room to ignore widespread ones.
    None where linked sets must be equal.
    """
    differ = 2 * (beyond - 1) * (100 - percent) // (100 + percent)
    if differ == 0:
        return None
    spare = int(np.ceil(2 * (differ + 1) * np.exp(-smallest / (differ + 1)))) + (differ + 1) // 4
    parts = differ + 1 + spare
    return np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64), spare


def composite_tokens(grams: np.ndarray, percent: int) -> list[tuple[int, np.ndarray]]:
    """Hashes of the parts of a set, for its own size class and the next larger one.

    One entry per cut: how many of its tokens may be left out, and the tokens.
    Linked sets share more tokens of a cut than either may leave out, so if both
    leave out the last ones of one common order, they still share the first.

    A set with more empty parts than it may ignore is cut again by another
    hash.  Linked sets share a part that is not empty, or both are cut again;
    after the last cut, empty parts count as well.
    """
    starts = size_classes(percent, 1 << max(10, int(len(grams)).bit_length() + 1))
    own = int(np.searchsorted(starts, len(grams), side="right")) - 1
    out = []
    for c in (own, own + 1):
        parts = parts_of_class(percent, int(starts[c]), int(starts[c + 1]))
        if parts is None:
            continue
        borders, spare = parts
        for cut in range(REDEALS):
            h = grams if cut == 0 else np.sort(mixed(grams, cut))
            ends = np.concatenate([[0], np.searchsorted(h, borders), [len(h)]])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64)])
            content = mixed(sums[ends[1:]] - sums[ends[:-1]], 1)
            tokens = mixed(content + np.arange(len(content), dtype=np.uint64), c * REDEALS + cut + 2)
            filled = ends[1:] > ends[:-1]
            again = len(filled) - filled.sum() > spare
            out.append((max(0, spare - int((~filled).sum())), tokens if again and cut == REDEALS - 1 else tokens[filled]))
            if not again:
                break
    return out


def bitmap(grams: np.ndarray) -> np.ndarray:
    """One bit per n-gram hash in a map of four to eight times as many bits, as bytes."""
    bits = np.zeros(1 << max(3, int(len(grams) * 4 - 1).bit_length()), dtype=np.uint8)
    bits[(grams & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little")


def may_link(a: list[np.ndarray], b: list[np.ndarray] | None, a_sizes: np.ndarray, b_sizes: np.ndarray | None,
             percent: int) -> np.ndarray:
    """Which sets of ``a`` and then of ``b`` can link with one of the other side, judged by bitmaps.

    Every bit that only one of two sets has stands for an n-gram that the other
    lacks, which bounds what they share.  Without ``b``, sets of ``a`` meet each
    other.
    """
    width = min(map(len, a + (b or [])))
    fold = lambda maps: np.stack([np.bitwise_or.reduce(m.reshape(-1, width), axis=0) for m in maps])
    one, two = fold(a), fold(b) if b else None
    other, sizes = (one, a_sizes) if two is None else (two, b_sizes)
    near_a, near_b = np.zeros(len(one), dtype=bool), np.zeros(len(other), dtype=bool)
    for i, (row, size) in enumerate(zip(one, a_sizes)):
        missing = np.bitwise_count(row & ~other).sum(axis=1, dtype=np.int64)
        extra = np.bitwise_count(other & ~row).sum(axis=1, dtype=np.int64)
        most = np.minimum(size - missing, sizes - extra)
        close = 100 * most >= percent * (size + sizes - most)
        if two is None:
            close[i] = False
        near_a[i] = close.any()
        near_b |= close
    return near_a | near_b if two is None else np.concatenate([near_a, near_b])


def links_between(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links between sets of ``a`` and ``b``, or within ``a``, that join separate components.

    Positions in ``b`` follow those in ``a``.
    """
    members = a if b is None else b
    shift = 0 if b is None else len(a)
    sizes = np.array([len(m) for m in members])
    union, place = np.unique(np.concatenate(members), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    component, links = np.arange(len(a) + (0 if b is None else len(b))), []
    for i, grams in enumerate(a):
        at = np.minimum(np.searchsorted(union, grams), len(union) - 1)
        at = at[union[at] == grams]
        if 100 * len(at) < percent * len(grams):
            continue
        here = np.zeros(len(union), dtype=np.int64)
        here[at] = 1
        shared = np.add.reduceat(here[place], starts)
        linked = np.flatnonzero(100 * shared >= percent * (len(grams) + sizes - shared)) + shift
        new, first = np.unique(component[linked], return_index=True)
        for c, j in zip(new.tolist(), linked[first].tolist()):
            if c != component[i]:
                links.append((i, j))
                component[component == c] = component[i]
    return links


def _with_texts(texts: DataFrame, openings: DataFrame, content, name: str) -> DataFrame:
    """``openings`` with ``content`` of each document's text, which is computed once per document."""
    fields = [c for c in openings.columns if c != "id"]
    asked = stored(openings.groupBy("id").agg(F.collect_list(F.struct(*fields)).alias("asked")), name)
    return (texts.join(broadcast_if_small(asked), "id").select("id", "asked", content("text").alias("content"))
            .select("id", "content", F.explode("asked").alias("asked")).select("id", "content", "asked.*"))


def tree_roots(parents: DataFrame) -> DataFrame:
    """``id, root`` of every node of a forest given as ``id, parent``, roots included.

    Each round follows all pointers twice as far, so the rounds grow with the
    logarithm of the deepest tree.
    """
    up = stored(parents.select("id", F.col("parent").alias("root")), "copies-trees")
    while True:
        beyond = broadcast_if_small(up.select(F.col("id").alias("root"), F.col("root").alias("next")))
        further = stored(up.join(beyond, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "copies-trees")
        up = further.drop("moved")
        if further.where("moved").isEmpty():
            return up.unionByName(up.select(F.col("root").alias("id"), "root").distinct())


def in_runs(rows: DataFrame, order: list[str], room: int) -> DataFrame:
    """``rows`` with the number of the ``run`` each lies in: neighbours in ``order`` whose ``n`` add up to ``room``."""
    ranges = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "copies-ranges")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum("n").alias("all")).select("range", F.sum("all").over(earlier).alias("start"))
    so_far = F.sum("n").over(Window.partitionBy("range").orderBy(*order))
    return (ranges.withColumn("so_far", so_far).join(F.broadcast(starts), "range")
            .withColumn("run", F.floor((F.coalesce("start", F.lit(0)) + F.col("so_far")) / room)))


def near_copies(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id") -> DataFrame:
    """``key, n_shingles, component_id`` of every document.

    Documents link when ``100 * intersection >= percent * union`` of their sets
    of ``n``-word shingles; ``component_id`` is the smallest key that can be
    reached over links, the document's own included.
    """
    in_short_batches(docs.sparkSession)

    @pandas_udf("n long, digest binary")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            grams = ngram_set(text or b"", n)
            rows.append((len(grams), xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None))
        return pd.DataFrame(rows, columns=["n", "digest"])

    @pandas_udf("array<array<long>>")
    def composite(texts: pd.Series) -> pd.Series:
        # Each cut's tokens follow the number that may be left out.
        return pd.Series([[np.concatenate([[spare], tokens.view(np.int64)])
                           for spare, tokens in composite_tokens(ngram_set(text, n), percent)] for text in texts])

    @pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([bitmap(ngram_set(text, n)).tobytes() for text in texts])

    @pandas_udf("binary")
    def whole_set(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_set(text, n).tobytes() for text in texts])

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    sketches = stored(texts.select("id", sketch("text").alias("s")).select("id", "s.*"), "copies-sketches")
    classes = stored(sketches.where("n > 0").groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                     .where("first < last").select("digest", "first"), "copies-repeated-sets")
    members = stored(sketches.join(broadcast_if_small(classes), "digest", "left")
                     .select("id", "n", F.coalesce("first", "id").alias("first")), "copies-classes")

    # Documents that can link with nothing but equal sets: copies, and those without words.
    settled = members.where("id <> first OR n = 0").select("id")
    tokens = (texts.join(broadcast_if_small(settled), "id", "left_anti")
              .select("id", F.posexplode(composite("text")).alias("cut", "tokens"))
              .select("id", "cut", F.col("tokens")[0].cast("int").alias("spare"),
                      F.explode(F.slice("tokens", 2, F.size("tokens") - 1)).alias("token")))
    same = Window.partitionBy("token")
    widest = Window.partitionBy("id", "cut").orderBy(F.desc("holders"), "token")
    shared = stored(tokens.withColumns({"home": F.min("id").over(same), "last": F.max("id").over(same),
                                        "holders": F.count(F.lit(1)).over(same)}).where("home < last")
                    .withColumn("place", F.row_number().over(widest)).where("place > spare")
                    .select("id", "token", "home"), "copies-shared-tokens")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("id").sort_values(["second", "id"])
        ids, split = rows["id"].to_numpy(), int((~rows["second"].to_numpy(dtype=bool)).sum())
        grams = [np.frombuffer(g, dtype=np.uint64) for g in rows["content"]]
        links = links_between(grams[:split], grams[split:] or None, percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["src", "dst"], dtype="int64")

    homes = stored(shared.groupBy("id", "home").agg(F.count(F.lit(1)).alias("times"))
                   .groupBy("id").agg(F.max(F.struct("times", -F.col("home"))).alias("best"))
                   .select("id", (-F.col("best")["col2"]).alias("home"))
                   .join(members.select("id", "n").distinct(), "id"), "copies-homes")
    guests = homes.where("id <> home")
    room = guests.groupBy("home").agg(F.ceil(F.sum("n") / GROUP_TOKENS).alias("parts"))
    guests = guests.join(room, "home").select(F.col("home").alias("a"), F.pmod(F.xxhash64("id"), F.col("parts")).alias("b"),
                                              F.lit(True).alias("second"), "id")
    hosts = guests.select("a", "b", F.lit(False).alias("second"), F.col("a").alias("id")).distinct()
    visits = _with_texts(texts, guests.unionByName(hosts), whole_set, "copies-visits")
    to_home = visits.groupBy("a", "b").applyInPandas(compare, "src long, dst long")
    roots = stored(tree_roots(to_home.select(F.col("dst").alias("id"), F.col("src").alias("parent"))), "copies-roots")

    # Documents outside all trees stand next to the tree of their home.
    placed = (homes.join(broadcast_if_small(roots), "id", "left")
              .join(broadcast_if_small(roots.select(F.col("id").alias("home"), F.col("root").alias("near"))), "home", "left")
              .select("id", "home", "n", F.coalesce("root", "id").alias("tree"), F.col("root").isNotNull().alias("inside"),
                      F.coalesce("root", "near", "home").alias("owner")))
    grouped = stored(in_runs(placed, ["owner", "inside", "home", "id"], GROUP_TOKENS)
                     .select("id", "tree", F.col("run").alias("group")).distinct(), "copies-groups")
    owned = stored(shared.select("id", "token").join(grouped, "id"), "copies-matrix")
    matrix = owned.groupBy("token", F.col("group").alias("other")).agg(F.min("tree").alias("low"), F.max("tree").alias("high"))
    meets = (owned.join(matrix, "token").where("low <> tree OR high <> tree")
             .select("id", F.least("group", "other").alias("a"), F.greatest("group", "other").alias("b"),
                     (F.col("group") > F.col("other")).alias("second")).distinct())
    meets = stored(meets, "copies-meetings")
    openings = _with_texts(texts, meets.join(members.select("id", "n"), "id"), bits, "copies-openings")
    # Most pairs of groups are tiny, so one call judges many of them.
    calls = 1 + meets.count() // 2000

    def passing(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["a", "b", "id"]).sort_values(["a", "b", "second", "id"])
        a, b, second, sizes = (rows[c].to_numpy() for c in ("a", "b", "second", "n"))
        maps, near = [np.frombuffer(m, dtype=np.uint8) for m in rows["content"]], np.zeros(len(rows), dtype=bool)
        borders = np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1
        for lo, hi in zip([0, *borders], [*borders, len(rows)]):
            if hi - lo > 1:
                split = hi - int(second[lo:hi].sum())
                near[lo:hi] = may_link(maps[lo:split], maps[split:hi] or None, sizes[lo:split], sizes[split:hi], percent)
        return rows.loc[near, ["a", "b", "second", "id", "n"]]
    near = (openings.withColumn("call", F.pmod(F.xxhash64("a", "b"), F.lit(calls))).groupBy("call")
            .applyInPandas(passing, "a long, b long, second boolean, id long, n long"))
    near = _with_texts(texts, near, whole_set, "copies-near")

    links = near.groupBy("a", "b").applyInPandas(compare, "src long, dst long")
    links = links.unionByName(roots.select(F.col("root").alias("src"), F.col("id").alias("dst")))
    components = connected_components(stored(links, "copies-links"))
    return (members.join(components, members["first"] == components["node"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first").alias("component_id")))
