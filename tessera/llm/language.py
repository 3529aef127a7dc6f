"""Language identification from averaged subword embeddings, with calibrated rejection.

A text's letters are lower-cased and everything else becomes one space; every
run of two to four characters is hashed to an embedding, the embeddings are
averaged over the whole text and a linear softmax picks the language.  The
model is trained by stochastic gradient descent; a temperature and a rejection
threshold are set on held-back rows.

Because averaging and the last layer are both linear, the trained model keeps
one row of class scores per hash bucket, and scoring a text is one table
look-up per character run.

Defined results for odd rows: NULL texts and texts without any letter get the
language ``und``, score 0 and are rejected; ties go to the first language in
alphabetical order; columns of the input that are named like a result column
are replaced.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from tessera.llm.learning import best_temperature, learning_sample, softmax
from tessera.llm.store import in_short_batches

UNDETERMINED = "und"
OTHER = re.compile(r"[\W\d_]+")


def subwords(text: str, buckets: int, at_once: int = 1_000_000) -> np.ndarray:
    """How often the runs of two, three and four characters of the letters of ``text`` fall into each bucket.

    Long texts are hashed in slices by where a run starts, so none is lost.
    """
    letters = f" {OTHER.sub(' ', text.lower()).strip()} "
    points = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    hits = np.zeros(buckets, np.int64)
    for start in range(0, len(points), at_once):
        code = c = points[start:start + at_once + 3].astype(np.uint64)
        for n in (1, 2, 3):
            code = code[:-1] * np.uint64(0x9E3779B97F4A7C15) + c[n:]
            found = (code[:at_once] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(40)
            hits += np.bincount((found % np.uint64(buckets)).astype(np.int64), minlength=buckets)
    return hits


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        hits = subwords(text, len(self.table))
        return hits @ self.table / max(hits.sum(), 1) + self.bias

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and calibrated probability of each text."""
        known = np.array([bool(self.languages) and t is not None and has_letter(t) for t in texts], dtype=bool)
        names, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        if known.any():
            p = softmax(np.stack([self.logits(t) for t, k in zip(texts, known) if k])
                        / self.temperature)
            names[known] = np.array(self.languages, dtype=object)[p.argmax(axis=1)]
            scores[known] = p.max(axis=1)
        return names.tolist(), scores


def fit_language(texts: list[str], labels: list[str], buckets: int = 1 << 13, dims: int = 12,
                 epochs: int = 25, rate: float = 40.0, wrongly_rejected: float = 0.001,
                 seed: int = 5) -> LanguageModel:
    """Train embeddings and softmax, then set the temperature and the rejection threshold.

    Each text also gives its first line as a short learning row.  Every fifth
    text is held back; the threshold is the confidence that all but a share
    ``wrongly_rejected`` of the rightly predicted held-back rows reach.
    """
    rows = [(t, y) for t, y in zip(texts, labels) if has_letter(t)]
    if not rows:
        raise ValueError("language identification needs labelled texts with letters")
    languages = sorted({y for _, y in rows})
    held = [i % 5 == 4 for i in range(len(rows)) for _ in (0, 1)]
    both = [(part, y) for t, y in rows for part in (t, t.strip().split("\n")[0])]
    x = np.zeros((len(both), buckets), dtype=np.float32)
    for i, (t, _) in enumerate(both):
        hit = subwords(t, buckets)
        x[i] = hit / hit.sum()
    y = np.array([languages.index(v) for _, v in both])
    held = np.array(held) & (len(rows) >= 5)
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.5, (buckets, dims)).astype(np.float32)
    last = rng.normal(0, 0.1, (dims, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    learn = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for part in np.array_split(rng.permutation(learn), max(1, len(learn) // 64)):
            mean = x[part] @ embed
            error = softmax(mean @ last + bias)
            error[np.arange(len(part)), y[part]] -= 1
            error /= len(part)
            back = x[part].T @ (error @ last.T)
            last -= 0.02 * step * (mean.T @ error)
            bias -= 0.002 * step * error.sum(axis=0)
            embed -= step * back
    model = LanguageModel(languages, (embed @ last).astype(np.float64), bias.astype(np.float64))
    z = x[held] @ model.table + bias
    model.temperature = best_temperature(z, y[held])
    p = softmax(z / model.temperature)
    right = np.sort(p.max(axis=1)[p.argmax(axis=1) == y[held]])
    if len(right):
        model.threshold = float(right[int(len(right) * wrongly_rejected)])
    return model


def learn_language(docs: DataFrame, key: str = "doc_id", label: str = "lang",
                   max_rows: int = 2500, max_chars: int = 60_000) -> LanguageModel:
    """Fit on at most ``max_rows`` labelled documents of at most ``max_chars`` characters.

    Without any that has letters, the model knows no language and rejects all texts.
    """
    texts, labels = learning_sample(docs, docs, key, label, max_rows, max_chars)
    if not any(map(has_letter, texts)):
        return LanguageModel([], np.zeros((1, 0)), np.zeros(0))
    return fit_language(texts, labels)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` and ``rejected``.

    A text is rejected when it has no letter or its calibrated score is below
    the model's threshold.  Each text is scored once, also where a filter on the
    result follows: Spark repeats a deterministic function for the filter, in a
    second Python worker of the same task.
    """
    in_short_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(batch: pd.Series) -> pd.DataFrame:
        names, scores = shared.value.predict(batch.where(batch.notna(), None).tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores, "rejected": [
            n == UNDETERMINED or s < shared.value.threshold for n, s in zip(names, scores)]})
    found = docs.withColumn("_language", predict.asNondeterministic()("text"))
    return found.withColumns({c: found["_language"][c] for c in ("lang_pred", "score", "rejected")}
                             ).drop("_language")
