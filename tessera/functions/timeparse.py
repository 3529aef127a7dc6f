"""Lenient reading of wall-clock times written ``yyyy-MM-dd HH:mm:ss[.ffffff]``.

A time is readable when, trimmed of white space, it has a four-digit year,
one- or two-digit month, day, hour, minute and second separated by ``-``, one
space and ``:``, an optional fraction of one to six digits, hour 0-23 and
minute and second 0-59.  Month and day are applied leniently, the way a lenient
calendar does: the time is January 1 of the year, plus ``month - 1`` months,
plus ``day - 1`` days, so ``2025-02-31`` is ``2025-03-03``.  The result is a
``TIMESTAMP_NTZ``; no time zone is involved, so the session's zone cannot change
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import trim_ws

TIME_PATTERN = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) "
                r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([.]([0-9]{1,6}))?$")


def with_wall_clock_time(df: DataFrame, text_col: str, out: str = "ts") -> DataFrame:
    """Add ``out``, the ``TIMESTAMP_NTZ`` read from ``text_col`` (NULL when unreadable)."""
    s, parts = f"_{out}_s", f"_{out}_parts"
    staged = df.withColumn(s, trim_ws(F.col(text_col)))
    staged = staged.withColumn(parts, F.when(F.col(s).rlike(TIME_PATTERN),
                                             F.split(F.col(s), "[-: .]", -1))).drop(s)
    p = F.col(parts)
    year, month, day, hour, minute, second = (F.get(p, i).try_cast("int") for i in range(6))
    frac = F.coalesce(F.get(p, 6), F.lit("0"))
    seconds = F.concat(F.get(p, 5), F.lit("."), frac).try_cast("decimal(8,6)")
    in_range = p.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
    base = F.make_timestamp_ntz(year, F.lit(1), F.lit(1), hour, minute, seconds)
    rolled = base + F.make_ym_interval(F.lit(0), month - 1) + F.make_dt_interval(day - 1)
    return staged.withColumn(out, F.when(in_range, rolled)).drop(parts)
