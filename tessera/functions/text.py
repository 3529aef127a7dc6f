"""Field splitting and number reading for raw delimited text.

The raw inputs hold numbers as text such as ``" -73.98 , 40.75 ,"``.  The rules
follow the JVM's ``String.split`` and ``String.trim``: trailing empty fields are
ignored, each field is trimmed of white space, and a field is a number only when
it is a finite decimal.  Everything here is a native Spark expression, so it
runs inside whole-stage code generation.

The helpers work in stages (split, then trim, then read numbers), each a
separate projection.  A field that is used several times is then computed once,
which keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.  NaN, Infinity and hex forms do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_MAX_DOUBLE = 1.7976931348623157e308


def trim_ws(c: Column) -> Column:
    """Strip leading and trailing white space (not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def split_fields(text: Column, sep: str = ",") -> Column:
    """Split on ``sep`` with trailing empty fields dropped, as the JVM's split does."""
    return F.split(F.regexp_replace(text, f"[{sep}]+$", ""), f"[{sep}]", -1)


def decimal_value(trimmed: Column) -> Column:
    """A trimmed field as a double when it is written as a decimal, else NULL."""
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def finite(value: Column) -> Column:
    """``value`` unless it is infinite or NaN."""
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)


def with_decimal_fields(df: DataFrame, text: Column, n: int, prefix: str) -> DataFrame:
    """Add ``<prefix>0..<prefix>{n-1}`` (first ``n`` fields as finite doubles, else
    NULL) and ``<prefix>n`` (the number of fields) read from comma text."""
    arr = f"{prefix}arr"
    staged = df.withColumn(arr, split_fields(text))
    staged = staged.withColumns({f"{prefix}t{i}": trim_ws(F.get(F.col(arr), i)) for i in range(n)}
                                | {f"{prefix}n": F.size(F.col(arr))}).drop(arr)
    staged = staged.withColumns({f"{prefix}v{i}": decimal_value(F.col(f"{prefix}t{i}"))
                                 for i in range(n)}).drop(*[f"{prefix}t{i}" for i in range(n)])
    staged = staged.withColumns({f"{prefix}{i}": finite(F.col(f"{prefix}v{i}")) for i in range(n)})
    return staged.drop(*[f"{prefix}v{i}" for i in range(n)])


def emit_where(df: DataFrame, cond: Column, values: dict[str, Column],
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, as ``keep`` columns plus ``values``.

    The values leave through a generator (``inline`` of a zero- or one-element
    array).  Predicates that later jobs put on them - filters, inferred
    not-null checks of join keys - then stay above it, instead of being
    pushed down with every parsing expression copied into them.
    """
    row = F.struct(*[c.alias(n) for n, c in values.items()])
    return df.select(*keep, F.inline(F.when(cond, F.array(row))))
