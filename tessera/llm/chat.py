r"""Chat formatting that provably reads back.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  Each rendered turn is parsed again by the deterministic reader
and compared with its source.  The reader refuses a turn with ``<|`` inside, as a
trainer's tokenizer could take that for a control string.  Where a turn is refused
or differs - the text itself contains a marker, or looks as if it had been
escaped - the text is escaped and the turn rendered again, until both are identical.

Escaping puts one more backslash between ``<`` and ``|`` wherever only
backslashes stand between them (``<|`` becomes ``<\|``), and reading takes one
away, so it can be undone for every text.  Line breaks in roles are escaped in
the same manner.

Defined results for odd rows: NULL roles and texts are empty; turns of equal
number are ordered by role, then text; repeated rows are repeated turns; a NULL
conversation id is a conversation of its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Inside a turn, ``<`` is never followed by ``|``.
TURN = re.compile(r"<\|im_start\|>([^<\n]*(?:<(?!\|)[^<\n]*)*)\n([^<]*(?:<(?!\|)[^<]*)*)<\|im_end\|>\n")
OPENING, ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    return OPENING.sub(lambda m: f"<\\{m[1]}|", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: f"<{m[1]}|", text)


def escape_role(role: str) -> str:
    return escape(role).replace("%", "%25").replace("\n", "%0A")


def unescape_role(role: str) -> str:
    return unescape(role.replace("%0A", "\n").replace("%25", "%"))


def read_turns(rendered: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of rendered text; raises where it is malformed."""
    turns, at = [], 0
    while at < len(rendered):
        m = TURN.match(rendered, at)
        if m is None:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(m[1]), unescape(m[2])))
        at = m.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn as it stands in the training text, escaped only if it must be."""
    for r, t in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        rendered = f"{START}{r}\n{t}{END}\n"
        try:
            if read_turns(rendered) == [(role, text)]:
                return rendered
        except ValueError:
            continue
    raise ValueError("a turn does not read back")


def formatted_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, formatted, loss_start, loss_end`` for each row of ``turns``.

    Joined in the order of ``place``, the parts of a conversation are its
    training text.  The loss falls on the characters from ``loss_start`` to
    before ``loss_end`` of a part: the text of assistant turns.  Parts of one
    conversation stay together and in order within a partition, with its id as text; they are
    handled one at a time, so a conversation may have any number of turns.
    """
    together = (turns.select(F.col("conv_id").cast("string"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                             F.coalesce("text", F.lit("")).alias("text"))
                .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, place = (), 0
        for batch in batches:
            places, parts, starts, ends = [], [], [], []
            for conv, role, text in zip(batch["conv_id"], batch["role"], batch["text"]):
                place = place + 1 if (conv,) == last else 0
                last = (conv,)
                part = render_turn(role, text)
                loss = role == "assistant"
                places.append(place)
                parts.append(part)
                starts.append(part.index("\n") + 1 if loss else 0)
                ends.append(len(part) - len(END) - 1 if loss else 0)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "place": places, "formatted": parts,
                                "loss_start": starts, "loss_end": ends})
    return together.mapInPandas(
        write, "conv_id string, place long, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, read from the parts that :func:`formatted_turns` returns.

    Gives the number of turns, a digest of all roles and texts, length and
    digest of the text under the loss mask, and the formatted length.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        conv, n, chars, loss_chars, turns, loss = None, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                if row.place == 0:
                    if n:
                        out.append((conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    conv = row.conv_id
                    n, chars, loss_chars, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
                for role, text in read_turns(row.formatted):
                    turns.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    n += 1
                masked = unescape(row.formatted[row.loss_start:row.loss_end])
                loss.update(masked.encode("utf-8", "surrogatepass"))
                loss_chars += len(masked)
                chars += len(row.formatted)
            yield pd.DataFrame(out, columns=columns)
        if n:
            yield pd.DataFrame([(conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)],
                               columns=columns)
    return formatted.mapInPandas(
        read, "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")
