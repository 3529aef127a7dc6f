"""Best-fit packing of tokenised documents into sequences, with certified bin counts.

Documents become token ids; only those longer than a sequence are cut, so that
every piece but the first fills a sequence.  Pieces are packed by best-fit
decreasing in groups that fit one task.  Dual feasible functions (Fekete and
Schepers, 2001) give a lower bound for the number of sequences that a group
needs.  Where the packing uses more, and for the emptiest sequence everywhere,
documents are taken out again, exchanged with those of other groups and packed
anew, until one group is left.  A group passes on one sequence or a sixteenth of
its pieces at most, so groups stay bounded on every level.

Defined results for odd rows: NULL texts are empty; an empty document is one
piece with only the end token; repeated rows are separate documents; an empty
table gives no pieces.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterable
from functools import lru_cache
from itertools import batched

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from tessera.llm.store import in_short_batches, stored
from tessera.operators.layout import broadcast_if_small

# How the public byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT_BY_SPACE = re.compile(r" (?:\s|$)")
# Longer blanks exceed what the faster encoder can match.
LONG_BLANK = re.compile(r"\s{100000}")
GROUP, FAN_IN = 2048, 16


class ByteBpe:
    """Ids of the tokenizer ``<folder>/<name>.json``, several times as fast.

    Uses the same vocabulary as ranks (``<name>.tiktoken``).  Tokens never span
    the start of a word that follows a single space, so a text's ids are those of
    its words in a row.  Up to ``room`` words are remembered, each with the space
    before it.  Texts are taken ``at_once`` by ``at_once``, which bounds the words
    held apart from those remembered; new ones are encoded in one call.  Texts that
    hold the name of a special token or a very long blank go to the tokenizer.
    """

    def __init__(self, folder: str, name: str, room: int = 150_000):
        self.full = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
        self.special = [t.content for t in self.full.get_added_tokens_decoder().values()]
        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.widths[list(ranks.values())] = list(map(len, ranks))
        self.ranked = tiktoken.Encoding(name, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.words, self.room = {}, room

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.ranked.encode_ordinary(text), dtype="<u4")

    def _whole(self, text: str) -> bytes | None:
        """Ids of a text that can't be split into words at its spaces."""
        if any(s in text for s in self.special) or LONG_BLANK.search(text):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        return self._ids(text).tobytes() if SPLIT_BY_SPACE.search(text) else None

    def _learn(self, words: list[str]) -> None:
        """Encode ``words`` in a row and cut their ids where each word ends."""
        ids = self._ids(" " + " ".join(words))
        ends = np.cumsum([len(w.encode("utf-8", "surrogatepass")) + 1 for w in words])
        cuts = 4 * np.searchsorted(np.cumsum(self.widths[ids]), ends, side="right")
        data = ids.tobytes()
        self.words.update(zip(words, map(data.__getitem__, map(slice, [0, *cuts.tolist()], cuts.tolist()))))

    def encode_all(self, texts: Iterable[str], at_once: int = 100) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [ids for some in batched(texts, at_once) for ids in self._encode_some(some)]

    def _encode_some(self, texts: tuple[str, ...]) -> list[bytes]:
        whole = [self._whole(t) for t in texts]
        split = [t.split(" ") if w is None else [""] for t, w in zip(texts, whole)]
        if len(self.words) > self.room:
            self.words.clear()
        new = list(set().union(*(words[1:] for words in split)) - self.words.keys())
        if new:
            self._learn(new)
        found = [w if w is not None else self._ids(words[0]).tobytes() + b"".join(map(self.words.__getitem__, words[1:]))
                 for w, words in zip(whole, split)]
        for word in new:
            if len(word) > 64:
                del self.words[word]
        return found

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@lru_cache(maxsize=2)
def byte_bpe(folder: str, name: str) -> ByteBpe:
    return ByteBpe(folder, name)


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """Start and length of each piece of a document; all but the first are full."""
    first = length % most or most
    return [(0, min(first, length))] + [(s, most) for s in range(first, length, most)]


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, tokenizer: str = "byte_bpe_50k",
                 end_id: int = 2, most: int = 1024, keep_ids: bool = True) -> DataFrame:
    """``docs`` with a row per piece: ``piece, start, length, ids_crc32, token_ids`` in place of ``text``.

    ``token_ids`` holds little-endian unsigned 32-bit ids, ``ids_crc32`` their
    checksum; without ``keep_ids`` there is only the latter.  ``tokenizer_dir``
    must be readable on every executor; by default the environment variable
    TOKENIZER_DIR names it.
    """
    in_short_batches(docs.sparkSession)
    end = np.array([end_id], dtype="<u4").tobytes()

    fields = "piece: int, start: long, length: long, ids_crc32: long" + (", token_ids: binary" if keep_ids else "")

    @pandas_udf(f"array<struct<{fields}>>")
    def pieces(texts: pd.Series) -> pd.Series:
        bpe = byte_bpe(tokenizer_dir or os.environ["TOKENIZER_DIR"], tokenizer)
        out = []
        for ids in bpe.encode_all(texts.fillna("")):
            ids, rows = ids + end, []
            for i, (s, n) in enumerate(cut(len(ids) // 4, most)):
                part = ids[4 * s:4 * (s + n)]
                rows.append({"piece": i, "start": s, "length": n, "ids_crc32": zlib.crc32(part)}
                            | ({"token_ids": part} if keep_ids else {}))
            out.append(rows)
        return pd.Series(out)
    names = ["piece", "start", "length", "ids_crc32", "token_ids"][:5 if keep_ids else 4]
    kept = [c for c in docs.columns if c not in (*names, "text")]
    return (docs.select(*kept, F.explode(pieces("text")).alias("_piece"))
            .select(*kept, *[F.col("_piece")[c].alias(c) for c in names]))


def fewest_bins(sizes: np.ndarray, room: int) -> int:
    """A proven lower bound for the bins of capacity ``room`` that ``sizes`` need.

    For each cut-off ``e`` up to half the capacity, sizes over ``room - e``
    count as a full bin and sizes under ``e`` as nothing.  For each number of
    parts, at most so many sizes over ``room / (parts + 1)`` share a bin, so each
    counts as one part, and those over twice that as two.
    """
    if not len(sizes):
        return 0
    count = np.bincount(sizes, minlength=room + 1)
    number, volume = np.cumsum(count), np.cumsum(count * np.arange(room + 1))
    e = np.arange(0, room // 2 + 1)
    below = np.where(e > 0, volume[np.maximum(e - 1, 0)], 0)
    load = room * (number[room] - number[room - e]) + volume[room - e] - below
    most, at = -(-load.max() // room), np.arange(room + 1)
    for parts in range(2, 17):
        whole, rest = np.divmod((parts + 1) * at, room)
        shares = count @ np.where(rest == 0, parts * at, room * whole)
        most = max(most, -(-shares // (parts * room)))
    return int(most)


def best_fit_decreasing(sizes: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and how full each bin is.

    Open bins are kept by free space; one bit per free space tells which exist.
    """
    bins, offsets, fill = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    by_free, present = [[] for _ in range(room + 1)], 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = present >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            b = by_free[free].pop()
            if not by_free[free]:
                present &= ~(1 << free)
        else:
            free, b = room, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, fill[b]
        fill[b] += size
        left = free - size
        if left:
            by_free[left].append(b)
            present |= 1 << left
    return bins, offsets, np.array(fill, dtype=np.int64)


def _pack_group(rows: pd.DataFrame, room: int) -> pd.DataFrame:
    """Pack one group; bins given up for exchange leave their rows without a bin."""
    rows = rows.sort_values(["length", "row"], ascending=[False, True])
    sizes = rows["length"].to_numpy()
    bins, offsets, fill = best_fit_decreasing(sizes, room)
    gap = len(fill) - fewest_bins(sizes, room)
    open_ = np.flatnonzero(fill < room)
    given_up = open_[np.argsort(fill[open_], kind="stable")][:8 * gap + 1]
    passed_on = np.cumsum(np.bincount(bins, minlength=len(fill))[given_up])
    given_up = given_up[:max(1, np.searchsorted(passed_on, len(rows) // FAN_IN, side="right"))]
    rows["bin"], rows["offset"], rows["kept"] = bins, offsets, ~np.isin(bins, given_up)
    return rows


def packed(pieces: DataFrame, most: int = 1024) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each row's ``length`` tokens.

    Rows are numbered as they are stored: a number worked out while reading would
    change with the number of cores.
    """
    items = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pack-pieces")
    sizes = items.select(F.col("_row").alias("row"), F.col("length").cast("long").alias("length"))
    schema = ("row long, length long, level int, part long, bin long, offset long, kept boolean")
    open_, level, done = sizes, 0, []
    number = sizes.count()
    while True:
        groups = max(1, -(-number // GROUP) if level == 0 else -(-groups // FAN_IN))
        dealt = open_.select("row", "length", F.lit(level).alias("level"),
                             F.pmod(F.xxhash64("row", F.lit(level)), F.lit(groups)).alias("part"),
                             F.lit(0).cast("long").alias("bin"), F.lit(0).cast("long").alias("offset"),
                             F.lit(False).alias("kept"))
        result = stored(dealt.groupBy("level", "part").applyInPandas(
            lambda rows: _pack_group(rows, most), schema), "pack-level")
        if groups == 1:
            done.append(result)
            break
        done.append(result.where("kept"))
        open_, level = result.where("NOT kept").select("row", "length"), level + 1
    places = done[0]
    for d in done[1:]:
        places = places.unionByName(d)
    places = places.select(F.col("row").alias("_row"), "offset", (
        F.shiftleft(F.col("level").cast("long"), 58) + F.shiftleft("part", 20) + F.col("bin")).alias("sequence_id"))
    return items.drop("sequence_id", "offset").join(broadcast_if_small(places), "_row").drop("_row")
