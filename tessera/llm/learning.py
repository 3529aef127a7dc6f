"""Bounded learning samples and calibration shared by the text classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row belongs to: CRC-32 of its key as text, modulo."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def learning_sample(rows: DataFrame, docs: DataFrame, key: str, label: str, max_rows: int,
                    max_chars: int) -> tuple[list[str], list]:
    """Texts and labels of at most ``max_rows`` labelled rows, drawn by a hash of the key.

    ``rows`` has ``key`` and ``label``; ``docs`` has ``key`` and ``text``.  The
    draw looks only at keys, so texts are read for the drawn rows alone.  Texts
    longer than ``max_chars`` are left out of the sample (not cut), which
    bounds what reaches the driver to ``max_rows * max_chars`` characters.
    The order is fixed, so the same tables give the same model.
    """
    drawn = (rows.select(F.col(key).alias("_key"), F.col(label).alias("_label"))
             .where(F.col("_key").isNotNull() & F.col("_label").isNotNull())
             .orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_rows))
    found = (docs.select(F.col(key).alias("_key"), F.col("text").alias("_text"))
             .join(F.broadcast(drawn), "_key")
             .where(F.col("_text").isNotNull() & (F.length("_text") <= max_chars))
             .collect())
    found.sort(key=lambda r: (r["_key"], str(r["_label"]), r["_text"]))
    order = np.random.default_rng(7).permutation(len(found))
    return [found[i]["_text"] for i in order], [found[i]["_label"] for i in order]


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives held-back rows the highest likelihood.

    ``logits`` has a column per class, ``labels`` the class positions.
    """
    if not len(labels):
        return 1.0
    grid = np.geomspace(0.25, 8.0, 61)
    rows = np.arange(len(labels))
    loss = [-np.log(softmax(logits / t)[rows, labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


class Adam:
    """Adam steps over a list of arrays, changed in place (Kingma and Ba, 2015)."""

    def __init__(self, arrays: list[np.ndarray], rate: float):
        self.arrays, self.rate, self.step = arrays, rate, 0
        self.mean = [np.zeros_like(a) for a in arrays]
        self.square = [np.zeros_like(a) for a in arrays]

    def update(self, gradients: list[np.ndarray]) -> None:
        self.step += 1
        for a, g, m, s in zip(self.arrays, gradients, self.mean, self.square):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            a -= self.rate * (m / (1 - 0.9 ** self.step)) / (np.sqrt(s / (1 - 0.999 ** self.step)) + 1e-8)
