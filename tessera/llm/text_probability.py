"""How probable texts are under a word-pair model of the corpus itself.

The model is a weighted backoff automaton.  Its states are the words that can
come before the next one; a state has an arc for every word that followed it in
the learning texts, and a failure arc, taken for any other word, to the start
state, which knows all words.  Reading a text from left to right adds up the
weights of the arcs taken and carries the state along.

A pair's probability mixes its share among the pairs of its first word with the
plain probability of its second word.  How much the pairs count depends on how
often the first word was seen; it is set to what predicts the learning words
best when each is left out of its own counts (Jelinek and Mercer, 1980).

The automaton grows with the corpus, so no task holds all of it.  Texts are
stored once as blocks of word numbers.  A block asks for the corpus counts of
its own words and pairs only; the requests are dealt by a hash of the pair, added
up there and answered to each block, which builds the arcs that its texts can take.

Words and pairs are told apart by 64-bit hashes: of ``n`` different ones, two
share a hash with a probability of about ``n * n / 2**65``.

Defined results for odd rows: a NULL text is empty; an empty text is just its
end; repeated rows are separate texts; an empty table gives no rows; without
learning texts every word has probability 1.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.store import in_short_batches, stored

# Words per block, and words whose requests meet in one task.
BLOCK, RANGE = 500_000, 2_000_000
# Added to the count of every word, and of one that stands for all unseen words.
ADDED = 0.1
# Ratios of the two predictions are counted in so many steps per power of two.
RATIO_STEPS = 4


class Places(dict):
    """Numbers words in the order in which they first come up; the end of a text, an empty word, is 0."""

    def __missing__(self, word: bytes) -> int:
        self[word] = place = len(self)
        return place


def packed(values: np.ndarray) -> bytes:
    """An array compressed byte by byte: first the lowest byte of each value, then the next."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _blocks(batches: Iterable[pd.DataFrame], block_words: int) -> Iterator[pd.DataFrame]:
    first, made = TaskContext.get().partitionId() << 32, 0
    places, keys, learn, texts, size = Places({b"": 0}), [], [], [], 0

    def block() -> pd.DataFrame:
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, places), "<u8", len(places))
        lengths = [len(t) for t in texts]
        return pd.DataFrame([{
            "block": first + made, "keys": keys, "learn": learn, "lengths": lengths, "n_words": size,
            "n_learn": sum(n for n, known in zip(lengths, learn) if known), "hashes": hashes.tobytes(),
            "words": packed(np.concatenate(texts))}])
    for batch in batches:
        for key, known, text in zip(batch["key"], batch["learn"], batch["text"]):
            words = text.lower().split()
            words.append(b"")
            keys.append(key)
            learn.append(bool(known))
            texts.append(np.fromiter(map(places.__getitem__, words), "<i4", len(words)))
            size += len(words)
            if size >= block_words:
                yield block()
                places, keys, learn, texts, size, made = Places({b"": 0}), [], [], [], 0, made + 1
    if keys:
        yield block()


class Pairs:
    """The words of a block and its different pairs of neighbours.

    A text's first word follows the end of the text before it.
    """

    def __init__(self, row):
        self.words = unpacked(row.words, "<i4")
        self.hashes = np.frombuffer(row.hashes, "<u8")
        self.width = len(self.hashes)
        self.learned = np.repeat(np.asarray(row.learn, bool), np.asarray(row.lengths))
        before = np.concatenate([[0], self.words[:-1]])
        self.codes, at = np.unique(before * self.width + self.words, return_inverse=True)
        self.first, self.second = np.divmod(self.codes, self.width)
        self.counts = np.bincount(at, self.learned, len(self.codes)).astype("<i8")
        pair = self.hashes[self.first] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.second]
        self.pair_hashes = (pair ^ (pair >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        self.word_order, self.pair_order = np.argsort(self.hashes), np.argsort(self.pair_hashes)

    def requests(self, ranges: int) -> Iterator[dict]:
        """Steps between sorted hashes, with the block's own counts, by kind (1: words, 2: pairs) and range."""
        word_counts = np.bincount(self.words, self.learned, self.width).astype("<i8")
        bounds = (np.arange(1, ranges) * (2 ** 64 / ranges)).astype("<u8")
        for kind, hashes, counts, order in ((1, self.hashes, word_counts, self.word_order),
                                            (2, self.pair_hashes, self.counts, self.pair_order)):
            cuts = [0, *np.searchsorted(hashes[order], bounds), len(order)]
            for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
                if b > a:
                    steps = np.diff(hashes[order[a:b]], prepend=np.uint64(0))
                    yield {"kind": kind, "part": part, "hashes": packed(steps), "counts": packed(counts[order[a:b]])}

    def totals(self, answers) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of the block's words and pairs, from the answers in order of kind and range."""
        both = []
        for kind, order in ((1, self.word_order), (2, self.pair_order)):
            counts = np.empty(len(order), np.int64)
            counts[order] = np.concatenate([unpacked(a["counts"], "<i8") for a in answers if a["kind"] == kind])
            both.append(counts)
        return both[0], both[1]


def _answered(requests: pd.DataFrame) -> pd.DataFrame:
    """The same requests with corpus counts in place of the blocks' own; ``seen`` adds up to the learned hashes."""
    hashes = [np.cumsum(unpacked(h, "<u8")) for h in requests["hashes"]]
    distinct, at = np.unique(np.concatenate(hashes), return_inverse=True)
    counts = np.concatenate([unpacked(c, "<i8") for c in requests["counts"]])
    total = np.bincount(at, counts, len(distinct)).astype("<i8")
    cuts = np.cumsum([len(h) for h in hashes])[:-1]
    seen = np.zeros(len(requests), np.int64)
    seen[0] = np.count_nonzero(total)
    return pd.DataFrame({"block": requests["block"], "kind": requests["kind"], "part": requests["part"],
                         "counts": [packed(c) for c in np.split(total[at], cuts)], "seen": seen})


@dataclass(frozen=True)
class Mixture:
    """Corpus size, vocabulary size, and how much pairs count by the power of two of their first word's count."""

    n_words: int
    n_distinct: int
    trust: np.ndarray

    def plain(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        """Probabilities of words by their counts, with ``left_out`` occurrences of each taken away."""
        return (counts - left_out + ADDED) / (self.n_words - left_out + ADDED * (self.n_distinct + 1))

    def trust_in(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, self.trust[np.log2(np.maximum(counts, 1)).astype(int)], 0.0)


def _ratios(known: DataFrame, plain: Mixture) -> DataFrame:
    """Learning words by the power of two of the count before them, and by how much better the pair predicts them."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                pairs = Pairs(row)
                words, both = pairs.totals(row.answers)
                before = words[pairs.first]
                usable = (pairs.counts > 0) & (before > 1)
                before, both, n = before[usable], both[usable], pairs.counts[usable]
                better = (both - 1) / (before - 1) / plain.plain(words[pairs.second][usable], 1)
                step = np.where(both > 1, np.round(np.log2(np.maximum(better, 1e-30)) * RATIO_STEPS), -10_000)
                found = pd.DataFrame({"power": np.log2(before).astype(int), "ratio": step.astype(int), "n": n})
                yield found.groupby(["power", "ratio"], as_index=False).sum()
    return known.mapInPandas(count, "power int, ratio int, n long").groupBy("power", "ratio").agg(F.sum("n").alias("n"))


def best_trust(ratios: list[tuple[int, int, int]]) -> np.ndarray:
    """For each power of two, the weight of pairs that makes the left-out words most probable."""
    grid, trust = np.linspace(0, 0.999, 1000), np.zeros(64)
    for power in sorted({r[0] for r in ratios}):
        ratio, n = np.array([r[1:] for r in ratios if r[0] == power], float).T
        better = np.where(ratio > -10_000, 2 ** (ratio / RATIO_STEPS), 0.0)
        trust[power] = grid[np.argmax(np.log(np.outer(grid, better) + 1 - grid[:, None]) @ n)]
    trust[0] = trust[1]  # a word seen once can't be left out
    return trust


@dataclass(frozen=True)
class Automaton:
    """The arcs that a block's texts can take; ``start`` holds the weights of the start state."""

    arcs: dict[int, float]
    failure: list[float]
    start: list[float]

    @classmethod
    def of(cls, pairs: Pairs, words: np.ndarray, both: np.ndarray, mixture: Mixture) -> Automaton:
        plain, trust = mixture.plain(words), mixture.trust_in(words)
        seen = both > 0
        first, second = pairs.first[seen], pairs.second[seen]
        weights = np.log10(trust[first] * both[seen] / words[first] + (1 - trust[first]) * plain[second])
        return cls(dict(zip(pairs.codes[seen].tolist(), weights.tolist())), np.log10(1 - trust).tolist(),
                   np.log10(plain).tolist())

    def read(self, words: list[int]) -> float:
        """Log10 probability of one text, from the state that every text starts in: after an end."""
        state, total, width = 0, 0.0, len(self.start)
        for word in words:
            weight = self.arcs.get(state * width + word)
            total += self.failure[state] + self.start[word] if weight is None else weight
            state = word
        return total


def _scores(known: DataFrame, mixture: Mixture) -> DataFrame:
    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                pairs = Pairs(row)
                words, both = pairs.totals(row.answers)
                automaton = Automaton.of(pairs, words, both, mixture)
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "key": row.keys, "n_tokens": np.asarray(row.lengths, np.int64),
                    "n_known": np.add.reduceat((words > 0).astype(np.int64)[pairs.words], starts),
                    "base_score": np.add.reduceat(np.array(automaton.start)[pairs.words], starts),
                    "score": [automaton.read(pairs.words[a:b].tolist()) for a, b in zip(starts, ends)]})
    return known.mapInPandas(read, "key string, n_tokens long, n_known long, base_score double, score double")


def text_probabilities(docs: DataFrame, learn: Column, key: str = "doc_id", block_words: int = BLOCK,
                       range_words: int = RANGE) -> DataFrame:
    """``key, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    Learns from the documents where ``learn`` is true.  Tokens are lower-cased
    words and one end per text; ``n_known`` of them occur in the ``train_tokens``
    learning tokens.  ``score`` is the text's log10 probability, ``base_score``
    the one by single words.  The last two parameters only set the size of tasks.
    """
    spark = docs.sparkSession
    in_short_batches(spark)
    texts = docs.select(F.col(key).cast("string").alias("key"), F.coalesce(learn, F.lit(False)).alias("learn"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    blocks = stored(texts.mapInPandas(
        lambda batches: _blocks(batches, block_words),
        "block long, keys array<string>, learn array<boolean>, lengths array<int>, n_words long, n_learn long, "
        "hashes binary, words binary"), "probability-blocks")
    size = blocks.agg(F.coalesce(F.sum("n_words"), F.lit(0)).alias("all"),
                      F.coalesce(F.sum("n_learn"), F.lit(0)).alias("learn")).first()
    ranges = max(1, -(-size["all"] // range_words))

    def ask(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                yield pd.DataFrame(Pairs(row).requests(ranges)).assign(block=row.block)
    asked = blocks.mapInPandas(ask, "block long, kind int, part int, hashes binary, counts binary")
    answers = stored(asked.groupBy("kind", "part").applyInPandas(
        _answered, "block long, kind int, part int, counts binary, seen long"), "probability-counts")
    distinct = answers.where("kind = 1").agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
    by_block = answers.groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("kind", "part", "counts"))).alias("answers"))
    known = stored(blocks.join(by_block, "block"), "probability-known")
    plain = Mixture(size["learn"], distinct, np.zeros(64))
    trust = best_trust([tuple(r) for r in _ratios(known, plain).collect()])
    return _scores(known, Mixture(size["learn"], distinct, trust)).select(
        F.col("key").cast(docs.schema[key].dataType).alias(key), "n_tokens", "n_known",
        F.lit(size["learn"]).cast("long").alias("train_tokens"), "base_score", "score")
