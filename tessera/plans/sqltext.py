"""DuckDB SQL fragments for the SQL statements that test the jobs.

They restate the text-reading rules of :mod:`tessera.functions` in DuckDB SQL
so that those statements can start from the raw tables.
"""

from __future__ import annotations

NUM_RE = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIME_RE = (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) "
           r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})([.]([0-9]{1,6}))?$")


def trim(e: str) -> str:
    return rf"regexp_replace({e}, '^\s+|\s+$', '', 'g')"


def num(e: str) -> str:
    t = trim(e)
    return (f"(CASE WHEN regexp_matches({t}, '{NUM_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
            f"THEN TRY_CAST({t} AS DOUBLE) END)")


def fields(e: str) -> str:
    return f"string_split(regexp_replace({e}, ',+$', ''), ',')"


def wall_time(e: str) -> str:
    t = trim(e)

    def g(i: int) -> str:
        return f"regexp_extract({t}, '{TIME_RE}', {i})"

    def n(i: int) -> str:
        return f"TRY_CAST({g(i)} AS BIGINT)"

    return (f"(CASE WHEN regexp_matches({t}, '{TIME_RE}') AND {n(4)} <= 23 "
            f"AND {n(5)} <= 59 AND {n(6)} <= 59 THEN "
            f"make_timestamp({n(1)}, 1, 1, {n(4)}, {n(5)}, 0) + to_months(CAST({n(2)} - 1 AS INT)) "
            f"+ to_days(CAST({n(3)} - 1 AS INT)) + to_microseconds({n(6)} * 1000000 "
            f"+ TRY_CAST(rpad({g(8)}, 6, '0') AS BIGINT)) END)")


def parsed_points(table: str, keep: str, text: str, strip_parens: bool = True,
                  strict: bool = False) -> str:
    """SELECT of every row as ``keep, x, y``, with NULL x and y when unreadable."""
    src = f"translate({text}, '()', '')" if strip_parens else text
    n_ok = "len(_f) = 2" if strict else "len(_f) >= 2"
    ok = f"{text} IS NOT NULL AND {n_ok} AND _x IS NOT NULL AND _y IS NOT NULL"
    return (f"SELECT {keep}, CASE WHEN {ok} THEN _x END AS x, CASE WHEN {ok} THEN _y END AS y "
            f"FROM (SELECT *, {num('_f[1]')} AS _x, {num('_f[2]')} AS _y "
            f"FROM (SELECT *, {fields(src)} AS _f FROM {table}))")


def points(table: str, keep: str, text: str, strip_parens: bool = True,
           strict: bool = False) -> str:
    """SELECT of readable points ``keep, x, y`` from ``table``."""
    return (f"SELECT * FROM ({parsed_points(table, keep, text, strip_parens, strict)}) "
            f"WHERE x IS NOT NULL")


def rects(table: str, keep: str, text: str = "rect", strict: bool = False) -> str:
    """SELECT of readable rectangles ``keep, rectangle, min_x, min_y, max_x, max_y``."""
    n_ok = f"len(_f) = 4 AND length({text}) > 0" if strict else "len(_f) >= 4"
    return (f"SELECT {keep}, {text} AS rectangle, least(x1, x2) AS min_x, least(y1, y2) AS min_y, "
            f"greatest(x1, x2) AS max_x, greatest(y1, y2) AS max_y FROM ("
            f"SELECT *, {num('_f[1]')} AS x1, {num('_f[2]')} AS y1, {num('_f[3]')} AS x2, "
            f"{num('_f[4]')} AS y2 FROM (SELECT *, {fields(text)} AS _f FROM {table} "
            f"WHERE {text} IS NOT NULL)) "
            f"WHERE {n_ok} AND x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL")


def events(table: str = "trip_records", keep: str = "trip_id") -> str:
    """SELECT of readable pickup events ``keep, ts, x, y``."""
    return (f"SELECT {keep}, ts, x, y FROM (SELECT {keep}, {wall_time('pickup_at')} AS ts, x, y FROM "
            f"({points(table, keep + ', pickup_at', 'pickup_point')})) WHERE ts IS NOT NULL")


def grid_cte(step: str = "0.01e0", z: str = "day(ts)", x_lo: int = -7450, x_hi: int = -7370,
             y_lo: int = 4050, y_hi: int = 4090, z_lo: int = 1, z_hi: int = 31) -> str:
    """CTEs ``ev``, ``counts`` and ``scored`` (cells with cnt, sum_w, w, gi)."""
    n = (x_hi - x_lo + 1) * (y_hi - y_lo + 1) * (z_hi - z_lo + 1)

    def span(c: str, lo: int, hi: int) -> str:
        return f"(least({c} + 1, {hi}) - greatest({c} - 1, {lo}) + 1)"

    return f"""ev AS ({events()}),
cells AS (SELECT trip_id, CAST(floor(x / {step}) AS BIGINT) AS x, CAST(floor(y / {step}) AS BIGINT) AS y,
  CAST({z} AS INT) AS z FROM ev),
counts AS (SELECT CAST(x AS INT) AS x, CAST(y AS INT) AS y, z, count(*) AS cnt FROM cells
  WHERE x BETWEEN {x_lo} AND {x_hi} AND y BETWEEN {y_lo} AND {y_hi} AND z BETWEEN {z_lo} AND {z_hi}
  GROUP BY ALL),
moments AS (SELECT coalesce(sum(CAST(cnt AS DOUBLE)), 0) / {n}.0 AS mean,
  sqrt(greatest(coalesce(sum(CAST(cnt AS DOUBLE) * CAST(cnt AS DOUBLE)), 0) / {n}.0
    - (coalesce(sum(CAST(cnt AS DOUBLE)), 0) / {n}.0) * (coalesce(sum(CAST(cnt AS DOUBLE)), 0) / {n}.0), 0))
  AS std FROM counts),
sums AS (SELECT a.x, a.y, a.z, a.cnt, CAST(sum(b.cnt) AS BIGINT) AS sum_w,
  CAST({span('a.x', x_lo, x_hi)} * {span('a.y', y_lo, y_hi)} * {span('a.z', z_lo, z_hi)} AS INT) AS w
  FROM counts a JOIN counts b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND b.y BETWEEN a.y - 1 AND a.y + 1
  AND b.z BETWEEN a.z - 1 AND a.z + 1 GROUP BY a.x, a.y, a.z, a.cnt),
scored AS (SELECT s.*, CASE WHEN m.std * sqrt(({n}.0 * w - CAST(w AS DOUBLE) * w) / {n - 1}.0) <> 0
  THEN (CAST(sum_w AS DOUBLE) - m.mean * w) / (m.std * sqrt(({n}.0 * w - CAST(w AS DOUBLE) * w) / {n - 1}.0))
  END AS gi FROM sums s, moments m)"""
