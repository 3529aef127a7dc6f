"""Spans of days on which a place is busier than normal, by a scan statistic.

A span of days is judged by how much likelier its events are if the place had a
rate of its own on those days (Kulldorff, 1997).  What is normal follows from the
place's share of all events and from how busy the days were everywhere, so
neither busy places nor busy days stand out by themselves.

Leaving out a day without events makes a span stronger, so the strongest one
begins and ends on days with events at the place.  Places are scanned apart from
each other, each with one row per day, however many events there are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.layout import broadcast_if_small
from tessera.session import materialized

# Spans whose strengths differ by less than this share are equally strong.
TIE = 1e-7
# Spans that are judged at once.
AT_ONCE = 1 << 20


def strongest_span(day: np.ndarray, n: np.ndarray, before: np.ndarray, upto: np.ndarray,
                   total: int) -> tuple[int, int, int, float, float] | None:
    """First and last day, events, expected events and strength of a place's strongest span.

    ``day`` ascends, with ``n`` events at the place; ``before`` and ``upto`` are
    the events of all places before that day and up to its end, ``total`` those
    of all days.  Equally strong spans go by fewest days, then by the earliest.
    None if no span has more events than expected.
    """
    ends = np.cumsum(n)
    starts, share = ends - n, ends[-1] / total

    @lru_cache(maxsize=1)
    def spans(first: int, last: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = ends - starts[first:last, None]
        expected = (upto - before[first:last, None]) * share
        more = (found > expected * (1 + 1e-12)) & (np.arange(len(day)) >= np.arange(first, last)[:, None])
        k, e = found[more], expected[more]
        strength = np.full(found.shape, -np.inf)
        strength[more] = k * np.log(k / e) + (total - k) * np.log1p((e - k) / (total - e))
        return found, expected, strength

    step = max(1, AT_ONCE // len(day))
    blocks = [(i, min(i + step, len(day))) for i in range(0, len(day), step)]
    most = max(spans(*b)[2].max() for b in blocks)
    if most == -np.inf:
        return None
    best = []
    for first, last in blocks:
        found, expected, strength = spans(first, last)
        i, j = np.nonzero(strength >= most * (1 - TIE))
        if len(i):
            start = day[first + i]
            at = np.lexsort((start, day[j] - start))[0]
            i, j = i[at], j[at]
            best.append((day[j] - start[at], start[at], day[j], found[i, j], expected[i, j], strength[i, j]))
    return min(best)[1:]


def demand_surges(daily: DataFrame) -> DataFrame:
    """``(x, y, first_day, last_day, pickups, expected, strength)``: each place's strongest span of days.

    ``daily`` has ``x, y, day`` and the number of events ``n``, once for each
    place and day with events.  Places that never exceed what is expected have
    no row.
    """
    daily = materialized(daily.select("x", "y", F.unix_date("day").alias("day"), "n"))
    days = daily.groupBy("day").agg(F.sum("n").alias("all_n"))
    upto = F.sum("all_n").over(Window.orderBy("day"))
    days = days.select("day", upto.alias("upto"), (upto - F.col("all_n")).alias("before"))
    total = daily.agg(F.sum("n")).first()[0]

    def scan(place: pd.DataFrame) -> pd.DataFrame:
        place = place.sort_values("day")
        span = strongest_span(*(place[c].to_numpy() for c in ("day", "n", "before", "upto")), total)
        rows = [] if span is None else [(place["x"].iloc[0], place["y"].iloc[0], *span)]
        return pd.DataFrame(rows, columns=["x", "y", "first_day", "last_day", "pickups", "expected", "strength"])

    # Few rows make long scans, so the number of tasks is set here and not by the size of the rows.
    tasks = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = daily.join(broadcast_if_small(days), "day").repartition(tasks, "x", "y")
    found = dealt.groupBy("x", "y").applyInPandas(
        scan, "x int, y int, first_day int, last_day int, pickups long, expected double, strength double")
    return found.withColumns({c: F.date_from_unix_date(c) for c in ("first_day", "last_day")})
