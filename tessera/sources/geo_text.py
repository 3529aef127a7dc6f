"""Typed point, rectangle and event tables from raw text, with a quarantine.

Each loader returns a :class:`Loaded` pair: the typed rows and the rows that
could not be read, with the raw text (or a reason) kept for inspection.  Both
are lazy views of the same input.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geometry import with_point, with_rect
from tessera.functions.text import emit_where
from tessera.functions.timeparse import with_wall_clock_time


class Loaded(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def _others(df: DataFrame, *drop: str) -> tuple[str, ...]:
    return tuple(c for c in df.columns if c not in drop)


def readable_points(df: DataFrame, text_col: str, strip_parens: bool = True,
                    strict: bool = False, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Rows of ``df`` whose point text is readable: ``keep`` columns plus ``x``, ``y``."""
    keep = _others(df, "x", "y") if keep is None else keep
    parsed = with_point(df.select(*dict.fromkeys((*keep, text_col))), text_col, strip_parens, strict)
    return emit_where(parsed, F.col("x").isNotNull(), {"x": F.col("x"), "y": F.col("y")}, keep)


def readable_rectangles(df: DataFrame, text_col: str = "rect", strict: bool = False,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows with readable rectangle text: ``keep``, ``rectangle`` (the raw text)
    and the ordered bounds ``min_x, min_y, max_x, max_y``."""
    parsed = with_rect(df.select(*dict.fromkeys((*keep, text_col))), text_col, strict)
    values = {"rectangle": F.col(text_col)} | {c: F.col(c) for c in
                                              ("min_x", "min_y", "max_x", "max_y")}
    return emit_where(parsed, F.col("min_x").isNotNull(), values, keep)


def load_points(poi: DataFrame, id_col: str = "point_id", text_col: str = "geom",
                extra: tuple[str, ...] = ("name", "kind")) -> Loaded:
    """Points of interest from ``x,y`` text; parentheses make a row unreadable."""
    parsed = with_point(poi.select(id_col, text_col, *extra), text_col, strip_parens=False)
    good = emit_where(parsed, F.col("x").isNotNull(),
                      {"x": F.col("x"), "y": F.col("y")} | {c: F.col(c) for c in extra},
                      (id_col,))
    bad = emit_where(parsed, F.col("x").isNull(), {"raw_text": F.col(text_col)}, (id_col,))
    return Loaded(good, bad)


def load_rectangles(zones: DataFrame, id_col: str = "zone_id", text_col: str = "rect",
                    extra: tuple[str, ...] = ("name", "kind")) -> Loaded:
    """Zones from ``x1,y1,x2,y2`` text; the raw text is kept as ``rectangle``."""
    parsed = with_rect(zones.select(id_col, text_col, *extra), text_col)
    values = {"rectangle": F.col(text_col)} | {
        c: F.col(c) for c in ("min_x", "min_y", "max_x", "max_y", *extra)}
    good = emit_where(parsed, F.col("min_x").isNotNull(), values, (id_col,))
    bad = emit_where(parsed, F.col("min_x").isNull(), {"raw_text": F.col(text_col)}, (id_col,))
    return Loaded(good, bad)


def with_event(df: DataFrame, time_col: str = "pickup_at",
               point_col: str = "pickup_point") -> DataFrame:
    """Add ``ts``, ``x`` and ``y`` read from a trip's time and point text (NULL
    when unreadable)."""
    return with_point(with_wall_clock_time(df, time_col, "ts"), point_col)


def load_trip_events(trips: DataFrame, id_col: str = "trip_id", time_col: str = "pickup_at",
                     point_col: str = "pickup_point") -> Loaded:
    """Pickup events ``(trip_id, ts, x, y)`` from raw trip records.

    A row is quarantined with reason ``bad_time`` when its time is unreadable
    (whatever its point), else ``bad_point`` when its point is unreadable.
    """
    parsed = with_event(trips.select(id_col, time_col, point_col), time_col, point_col)
    ok = F.col("ts").isNotNull() & F.col("x").isNotNull()
    good = emit_where(parsed, ok, {"ts": F.col("ts"), "x": F.col("x"), "y": F.col("y")}, (id_col,))
    reason = F.when(F.col("ts").isNull(), "bad_time").otherwise("bad_point")
    bad = emit_where(parsed, ~ok, {"reason": reason}, (id_col,))
    return Loaded(good, bad)
