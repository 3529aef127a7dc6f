"""Quality scores of documents from random-indexing word vectors and a small network.

Random indexing (Kanerva et al., 2000): every word and every word shape gets a
fixed sparse random index vector; its word vector is the sum of the index
vectors met within two words of it in the learning sample.  A document is the
mean of its words' vectors, and a two-layer network turns that, the length and
the share of immediate repeats into the probability of good quality, calibrated by a temperature.

A word's shape ("Aa", "a***", "AA!!") keeps its case and punctuation, so that
words never seen in the sample still say how they are written.

Defined results for odd rows: NULL and empty texts are scored like a document
without words; repeated rows and ties get equal scores; columns of the input
that are named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tessera.llm.learning import Adam, best_temperature, learning_sample
from tessera.llm.store import in_short_batches

LETTERS = re.compile(r"[^\W\d_]+")
REPEATED = re.compile(r"(.)\1+")
EDGES = re.compile(r"^[\W\d_]+|[\W\d_]+$")


def word_shape(word: str) -> str:
    """How a word is written: letter runs as ``a``, ``Aa`` or ``AA``, digits as 0, repeats once."""
    def run(m: re.Match) -> str:
        w = m[0]
        return "AA" if len(w) > 1 and w.isupper() else "Aa" if w[0].isupper() else "a"
    if word.isalpha():
        return "AA" if len(word) > 1 and word.isupper() else "Aa" if word[0].isupper() else "a"
    return LETTERS.sub(run, REPEATED.sub(r"\1", re.sub(r"\d+", "0", word)))


def words_of(text: str, longest: int = 32) -> list[str]:
    """The words of ``text``; longer ones, as in writing without spaces, in parts of half of ``longest``."""
    words = text.split()
    if max(map(len, words), default=0) <= longest:
        return words
    part = longest // 2
    return [p for w in words for p in ([w] if len(w) <= longest else [w[i:i + part] for i in range(0, len(w), part)])]


class WordCodes(dict):
    """Position of a word's vector in the lexical and in the shape table, packed in one integer.

    Remembers up to ``room`` words; further words are looked up anew each time.
    """

    def __init__(self, words: dict[str, int], shapes: dict[str, int], room: int = 200_000):
        super().__init__()
        self.words, self.shapes, self.room = words, shapes, room

    def __missing__(self, word: str) -> int:
        core = word.lower() if word.isalpha() else EDGES.sub("", word).lower()
        code = self.words.get(core, 0) * len(self.shapes) + self.shapes.get(word_shape(word), 0)
        if len(self) < self.room:
            self[word] = code
        return code


@dataclass
class QualityModel:
    words: dict[str, int]
    shapes: dict[str, int]
    word_vectors: np.ndarray
    shape_vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    @cached_property
    def codes(self) -> WordCodes:
        return WordCodes(self.words, self.shapes)

    def pool(self, texts: list[str], at_once: int = 200_000) -> np.ndarray:
        """The mean word and shape vectors of each text, its logarithmic length and the share
        of its words that repeat the word before."""
        d = self.word_vectors.shape[1]
        out = np.zeros((len(texts), d + self.shape_vectors.shape[1] + 2), dtype=np.float32)
        for i, text in enumerate(texts):
            words = words_of(text)
            if not words:
                continue
            total = np.zeros(out.shape[1] - 2)
            for start in range(0, len(words), at_once):
                part = words[start:start + at_once]
                code = np.fromiter(map(self.codes.__getitem__, part), dtype=np.int64, count=len(part))
                lexical = np.bincount(code // len(self.shapes))
                shape = np.bincount(code % len(self.shapes))
                used = np.flatnonzero(lexical)
                total[:d] += lexical[used] @ self.word_vectors[used]
                total[d:] += shape @ self.shape_vectors[:len(shape)]
            out[i, :-2] = total / len(words)
            out[i, -2] = np.log1p(len(words))
            out[i, -1] = sum(map(eq, words, islice(words, 1, None))) / len(words)
        return out

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ w1 + b1) @ w2 + b2

    def scores(self, texts: list[str]) -> np.ndarray:
        z = self.logits(self.pool(texts))[:, 0].astype(np.float64) / self.temperature
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def _context_vectors(ids: np.ndarray, size: int, units: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Sum of the index vectors met within two places of each id, scaled to length one.

    ``units`` pairs ids along the text with their index vectors.  Id 0 stands
    for unknown units and keeps a zero vector.
    """
    out = np.zeros((size, units[0][1].shape[1]))
    for k in range(out.shape[1]):
        met = sum(index[along, k] for along, index in units)
        for gap in (1, 2):
            out[:, k] += np.bincount(ids[:-gap], weights=met[gap:], minlength=size)
            out[:, k] += np.bincount(ids[gap:], weights=met[:-gap], minlength=size)
    out[0] = 0
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_quality(texts: list[str], labels: list[int], dims: int = 24, vocabulary: int = 20_000,
                hidden: int = 24, epochs: int = 40, seed: int = 11) -> QualityModel:
    """Learn word vectors, the network and its temperature from labelled texts.

    Every fifth text is held back for the temperature.
    """
    if len(set(labels)) < 2:
        raise ValueError("quality needs learning rows of both labels")
    rng = np.random.default_rng(seed)
    seen, shaped = Counter(), Counter()
    for text in texts:
        for word in words_of(text):
            seen[EDGES.sub("", word).lower()] += 1
            shaped[word_shape(word)] += 1
    words = {w: i for i, (w, n) in enumerate(chain([("", 0)], (
        x for x in seen.most_common(vocabulary) if x[0] and x[1] > 1)))}
    shapes = {s: i for i, (s, _) in enumerate(chain([("", 0)], shaped.most_common(1000)))}
    codes = WordCodes(words, shapes)
    stream = np.fromiter((codes[w] for t in texts for w in words_of(t)), dtype=np.int64)

    def sparse_index(n: int) -> np.ndarray:
        return rng.choice([-1.0, 0.0, 1.0], size=(n, dims), p=[0.1, 0.8, 0.1])
    word_ids, shape_ids = stream // len(shapes), stream % len(shapes)
    word_index, shape_index = sparse_index(len(words)), sparse_index(len(shapes))
    word_index[0] = 0
    units = [(word_ids, word_index), (shape_ids, shape_index)]
    model = QualityModel(
        words, shapes, _context_vectors(word_ids, len(words), units) + word_index.astype(np.float32),
        _context_vectors(shape_ids, len(shapes), units) + shape_index.astype(np.float32),
        np.zeros(1), np.ones(1), [], 1.0)
    x, y = model.pool(texts), np.asarray(labels, dtype=np.float32)
    model.centre, model.spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = (x - model.centre) / model.spread
    held = np.arange(len(y)) % 5 == 4
    learn = np.flatnonzero(~held)
    w1 = rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)).astype(np.float32)
    b1, b2 = np.zeros(hidden, np.float32), np.zeros(1, np.float32)
    w2 = rng.normal(0, hidden ** -0.5, (hidden, 1)).astype(np.float32)
    model.layers = [w1, b1, w2, b2]
    adam = Adam(model.layers, rate=0.01)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            h = np.tanh(x[rows] @ w1 + b1)
            error = (1 / (1 + np.exp(-(h @ w2 + b2))) - y[rows, None]) / len(rows)
            back = error @ w2.T * (1 - h * h)
            adam.update([x[rows].T @ back + 1e-4 * w1, back.sum(axis=0),
                         h.T @ error + 1e-4 * w2, error.sum(axis=0)])
    z = (np.tanh(x[held] @ w1 + b1) @ w2 + b2)[:, 0]
    model.temperature = best_temperature(np.stack([np.zeros_like(z), z], axis=1),
                                         y[held].astype(int))
    return model


@dataclass
class SameForAll:
    """Stands in for a model where the labels tell nothing apart."""
    score: float

    def scores(self, texts: list[str]) -> np.ndarray:
        return np.full(len(texts), self.score)


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality",
                  max_rows: int = 6000, max_chars: int = 60_000) -> QualityModel | SameForAll:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    Where all of them have one label, every document gets it as its score, and
    0.5 where there are none.
    """
    texts, found = learning_sample(labels, docs, key, label, max_rows, max_chars)
    if len(set(found)) < 2:
        return SameForAll(float(found[0]) if found else 0.5)
    return fit_quality(texts, found)


def with_quality(docs: DataFrame, model: QualityModel | SameForAll) -> DataFrame:
    """``docs`` with ``score``, the probability that its whole text is of good quality."""
    in_short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(batch.fillna("").tolist()))
    return docs.withColumn("score", score("text"))
