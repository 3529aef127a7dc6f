"""Reading points and rectangles from their raw text.

Two policies exist because the jobs built on them differ:

* *lenient*: at least ``n`` fields, extra fields ignored (points need 2,
  rectangles 4).  Used by the spatial filters and joins and by the grid jobs.
* *strict*: exactly ``n`` fields.  Used by the per-zone counts, where a point with
  a third field or a rectangle with five fields matches nothing.

``strip_parens`` removes every ``(`` and ``)`` first, as trip feeds write points
as ``(x,y)``; point-of-interest files do not, so there a parenthesis makes the
row unreadable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import with_decimal_fields


def with_point(df: DataFrame, text_col: str, strip_parens: bool = True, strict: bool = False,
               x: str = "x", y: str = "y") -> DataFrame:
    """Add ``x`` and ``y`` doubles read from ``text_col``; both NULL when unreadable."""
    text = F.col(text_col)
    src = F.translate(text, "()", "") if strip_parens else text
    p = f"_{x}_p"
    staged = with_decimal_fields(df, src, 2, p)
    n_ok = F.col(f"{p}n") == 2 if strict else F.col(f"{p}n") >= 2
    ok = text.isNotNull() & n_ok & F.col(f"{p}0").isNotNull() & F.col(f"{p}1").isNotNull()
    return staged.withColumns({x: F.when(ok, F.col(f"{p}0")), y: F.when(ok, F.col(f"{p}1"))}).drop(
        f"{p}0", f"{p}1", f"{p}n")


def with_rect(df: DataFrame, text_col: str, strict: bool = False) -> DataFrame:
    """Add ``min_x, min_y, max_x, max_y`` read from ``x1,y1,x2,y2`` text.

    Corners may come in either order; bounds are the least and greatest of
    each axis.  Zero-width rectangles are valid.  All four are NULL when the
    text is unreadable.
    """
    text = F.col(text_col)
    p = "_r_p"
    staged = with_decimal_fields(df, text, 4, p)
    x1, y1, x2, y2 = (F.col(f"{p}{i}") for i in range(4))
    n_ok = F.col(f"{p}n") == 4 if strict else F.col(f"{p}n") >= 4
    ok = (text.isNotNull() & n_ok & x1.isNotNull() & y1.isNotNull()
          & x2.isNotNull() & y2.isNotNull())
    if strict:
        ok = ok & (F.length(text) > 0)
    return staged.withColumns({
        "min_x": F.when(ok, F.least(x1, x2)), "min_y": F.when(ok, F.least(y1, y2)),
        "max_x": F.when(ok, F.greatest(x1, x2)), "max_y": F.when(ok, F.greatest(y1, y2)),
    }).drop(*[f"{p}{i}" for i in range(4)], f"{p}n")


def parse_rect_literal(text: str) -> tuple[float, float, float, float]:
    """Parse a rectangle given as a job parameter into ordered bounds."""
    parts = [p.strip() for p in text.rstrip(",").split(",")]
    if len(parts) < 4:
        raise ValueError(f"rectangle needs four numbers: {text!r}")
    x1, y1, x2, y2 = (float(p) for p in parts[:4])
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)
