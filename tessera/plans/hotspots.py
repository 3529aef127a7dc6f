"""Space-time hotspot jobs over the raw trip feed.

Pickup events with a readable time and point are binned into the study grid
(0.01-degree cells by day of month unless stated), counted per cell, and
scored with Getis-Ord Gi*.  See :mod:`tessera.operators.grid` for the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators import grid as G
from tessera.operators.area_sums import rectangle_sums, summed_area
from tessera.operators.graph import connected_components
from tessera.functions.text import split_fields
from tessera.operators.layout import with_global_rank
from tessera.operators.spatial import range_join
from tessera.operators.surges import demand_surges as strongest_surges
from tessera.plans import sqltext as Q
from tessera.plans.inputs import pickup_events, pickups, trips, zone_rects
from tessera.session import fresh_dir, materialized
from tessera.sources.delimited import read_delimited
from tessera.sources.geo_text import load_trip_events, readable_rectangles, with_event


def _counts(spark: SparkSession, tables_dir: str, grid: G.Grid = G.DEFAULT_GRID) -> DataFrame:
    """Cell counts, checkpointed: at most one row per grid cell, read by both
    the neighbourhood sums and the moments."""
    return materialized(G.cell_counts(pickup_events(spark, tables_dir), grid))


def assign_grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cell ``(x, y, z)`` of every readable pickup event, no bounds applied."""
    return G.assign_grid_cells(pickup_events(spark, tables_dir), keep=("trip_id",))


def clip_study_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binned pickup events inside the study area."""
    cells = G.assign_grid_cells(pickup_events(spark, tables_dir), keep=("trip_id",))
    return G.clip_study_area(cells)


def cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per non-empty study-area cell."""
    return _counts(spark, tables_dir)


def grid_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and standard deviation of the counts over all grid cells."""
    return G.grid_moments(_counts(spark, tables_dir))


def neighborhood_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3x3x3 block sums and in-bounds block sizes of the non-empty cells."""
    return G.neighborhood_sums(_counts(spark, tables_dir)).select("x", "y", "z", "sum_w", "w")


def gi_star_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gi* z-score of every non-empty cell."""
    return G.gi_star_scores(_counts(spark, tables_dir)).select(
        "x", "y", "z", "cnt", "sum_w", "w", "gi")


def _ranking(events: DataFrame, grid: G.Grid) -> DataFrame:
    scored = G.gi_star_scores(materialized(G.cell_counts(events, grid)), grid)
    return G.rank_by_score(scored).select("rank", "x", "y", "z")


def counts_with_skips(trips_df: DataFrame, grid: G.Grid = G.DEFAULT_GRID) -> DataFrame:
    """One aggregation over the raw feed: ``(status, x, y, z, cnt)``.

    ``status`` is ``ok`` for in-area events (one row per non-empty cell) and
    ``bad_time``, ``bad_point`` or ``outside`` for the rest (one row each,
    without a cell), so the skipped rows are counted in the same pass that
    counts the cells.
    """
    return tally_events(with_event(trips_df.select("pickup_at", "pickup_point")), grid)


def tally_events(events: DataFrame, grid: G.Grid = G.DEFAULT_GRID) -> DataFrame:
    """:func:`counts_with_skips` of parsed events, with NULL for unreadable times and points."""
    cells = events.select(F.col("ts"), F.col("x").isNull().alias("_bad_point"),
                      F.floor(F.col("x") / grid.step).alias("x"),
                      F.floor(F.col("y") / grid.step).alias("y"),
                      grid.time_index(F.col("ts")).alias("z"))
    status = (F.when(F.col("ts").isNull(), "bad_time").when(F.col("_bad_point"), "bad_point")
              .when(~G.in_study_area(grid), "outside").otherwise("ok"))
    tagged = cells.withColumn("status", status)
    ok = F.col("status") == "ok"
    return tagged.groupBy(
        "status", *[F.when(ok, F.col(c).cast("int")).alias(c) for c in ("x", "y", "z")]
    ).agg(F.count(F.lit(1)).alias("cnt"))


def hotspot_ranking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole hotspot job: raw trips to every scored cell, ranked by Gi*.

    Cell counts and the numbers of skipped rows come from one pass over the
    feed.  The ranking is stored in ``ranking`` and the number of skipped rows by
    reason next to it in ``skipped``; the ranking is returned.
    """
    return store_ranking(counts_with_skips(trips(spark, tables_dir)), out_dir or fresh_dir(spark, "hotspot_ranking"))


def store_ranking(tally: DataFrame, out: str, grid: G.Grid = G.DEFAULT_GRID) -> DataFrame:
    """Store the ranking of the cells in ``tally`` and its skipped rows by reason; return the ranking."""
    spark, tally = tally.sparkSession, materialized(tally)
    tally.where(F.col("status") != "ok").select("status", "cnt").write.parquet(f"{out}/skipped")
    counts = tally.where(F.col("status") == "ok").select("x", "y", "z", "cnt")
    scored = G.gi_star_scores(counts, grid)
    G.rank_by_score(scored).select("rank", "x", "y", "z").write.parquet(f"{out}/ranking")
    return spark.read.parquet(f"{out}/ranking")


def analyse_trip_files(spark: SparkSession, trip_path: str, zone_path: str, out: str, time_field: int = 1,
                       point_field: int = 5) -> DataFrame:
    """Pickups per zone and the ranking of hot cells, from ``;`` trip files and tab-separated zone files.

    Fields may be quoted and hold separators and line breaks; a zone's rectangle
    comes first.  The trips are parsed once and stored typed; both analyses read
    them there.  Stores ``zones``, ``ranking`` and ``skipped`` (trip rows that the
    ranking left out, by reason) under ``out`` and returns both results in one
    table, told apart by ``analysis``.
    """
    raw = read_delimited(spark, trip_path, ";", quoted=True).select(
        F.col(f"_c{time_field}").alias("pickup_at"), F.col(f"_c{point_field}").alias("pickup_point"))
    # Zone counts take points of exactly two fields, the grid ignores further ones.
    two_fields = F.size(split_fields(F.translate("pickup_point", "()", ""))) == 2
    with_event(raw).select("ts", "x", "y", two_fields.alias("exact")).write.parquet(f"{out}/trips")
    events = spark.read.parquet(f"{out}/trips")
    ranking = store_ranking(tally_events(events), out)
    zones = readable_rectangles(read_delimited(spark, zone_path, quoted=True), "_c0", strict=True)
    counts = range_join(zones, events.where("exact AND x IS NOT NULL").select("x", "y")).groupBy("rectangle").agg(
        F.count("*").alias("count"))
    with_global_rank(counts, [F.col("rectangle")]).select("rank", "rectangle", "count").write.parquet(f"{out}/zones")
    both = spark.read.parquet(f"{out}/zones").select(F.lit("zone").alias("analysis"), "*").unionByName(
        ranking.select(F.lit("cell").alias("analysis"), "*"), allowMissingColumns=True)
    return both.select("analysis", "rank", "rectangle", "count", "x", "y", "z")


def hotspot_ranking_day_of_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspot ranking with day of year as the time axis (z 1..366)."""
    return _ranking(pickup_events(spark, tables_dir), G.DAY_OF_YEAR_GRID)


def hotspot_ranking_fine_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotspot ranking on 0.005-degree cells."""
    return _ranking(pickup_events(spark, tables_dir), G.FINE_GRID)


def hotspot_top_k(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` hottest cells with their scores.

    A top-k sort keeps ``k`` rows per partition and merges them; no full sort.
    """
    scored = G.gi_star_scores(_counts(spark, tables_dir))
    top = scored.orderBy(F.col("gi").desc_nulls_last(), "x", "y", "z").limit(k)
    w = Window.orderBy(F.col("gi").desc_nulls_last(), "x", "y", "z")
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "x", "y", "z", "cnt", "gi")


def weekly_zone_scores(zones: DataFrame, events: DataFrame, grid: G.Grid = G.DEFAULT_GRID) -> DataFrame:
    """``zone_id, week, rank, pickups, gi`` per zone and ISO week with events inside the zone.

    A zone's neighbourhood is its cells and one more on each side, in its week and
    the weeks before and after it, as far as they have events.  Sums come from a
    summed-area table per week, so a large zone costs as much as a small one.
    """
    step = F.lit(grid.step)
    cells = events.select("x", "y", F.trunc(F.to_date("ts"), "week").alias("week"),
                          F.floor(F.col("x") / step).alias("cell_x"), F.floor(F.col("y") / step).alias("cell_y"))
    cells = cells.where(F.col("cell_x").between(grid.x_lo, grid.x_hi) & F.col("cell_y").between(grid.y_lo, grid.y_hi))
    counts = materialized(cells.groupBy("week", F.col("cell_x").cast("int").alias("x"), F.col("cell_y").cast("int")
                                        .alias("y")).agg(F.count("*").alias("cnt")))
    # Each week's counts also go to the week before and after it.
    three = F.explode(F.array(*[F.struct(F.date_add("week", d).alias("at")) for d in (-7, 0, 7)]))
    weeks = counts.select("week").distinct()
    near = weeks.select(three.alias("t")).groupBy(F.col("t.at").alias("week")).agg(F.count("*").alias("n_near"))
    near = weeks.join(near, "week")
    around = counts.select("x", "y", "cnt", three.alias("t")).groupBy(F.col("t.at").alias("week"), "x", "y").agg(
        F.sum("cnt").alias("cnt"))
    table = summed_area(around, weeks, grid, "week")

    pickups_in = range_join(zones.select("zone_id", "min_x", "min_y", "max_x", "max_y"), cells.select("x", "y", "week")
                            ).groupBy("zone_id", "week").agg(F.count("*").alias("pickups"))
    bounds = {"x1": F.greatest(F.floor(F.col("min_x") / step) - 1, F.lit(grid.x_lo)),
              "x2": F.least(F.floor(F.col("max_x") / step) + 1, F.lit(grid.x_hi)),
              "y1": F.greatest(F.floor(F.col("min_y") / step) - 1, F.lit(grid.y_lo)),
              "y2": F.least(F.floor(F.col("max_y") / step) + 1, F.lit(grid.y_hi))}
    asked = materialized(pickups_in.join(zones.select("zone_id", *[c.cast("int").alias(n) for n, c in bounds.items()]),
                                         "zone_id").join(near, "week"))
    moments = counts.agg(F.struct(F.sum(F.col("cnt").cast("double")).alias("s1"),
                                  F.sum(F.col("cnt").cast("double") * F.col("cnt")).alias("s2"),
                                  F.count_distinct("week").alias("weeks"))).scalar()
    summed = asked.join(rectangle_sums(asked, table, ["zone_id"], "week"), ["zone_id", "week"]).withColumn("_m", moments)
    n = F.col("_m.weeks") * float((grid.x_hi - grid.x_lo + 1) * (grid.y_hi - grid.y_lo + 1))
    w = (F.col("x2") - F.col("x1") + 1) * (F.col("y2") - F.col("y1") + 1) * F.col("n_near")
    scored = summed.withColumn("gi", G.gi_score(F.col("sum_w"), w, *G.mean_and_std(F.col("_m"), n), n))
    order = Window.partitionBy("week").orderBy(F.col("gi").desc_nulls_last(), "zone_id")
    return scored.select("zone_id", "week", F.row_number().over(order).cast("long").alias("rank"), "pickups", "gi")


def zone_weekly_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zones ranked by Gi* in every ISO week."""
    return weekly_zone_scores(zone_rects(spark, tables_dir), pickup_events(spark, tables_dir))


def demand_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days on which pickups most exceed what is normal, for every 0.01-degree cell of the study area."""
    grid = G.DEFAULT_GRID
    cells = pickup_events(spark, tables_dir).select(
        F.floor(F.col("x") / grid.step).alias("x"), F.floor(F.col("y") / grid.step).alias("y"), F.to_date("ts").alias("day"))
    inside = cells.where(F.col("x").between(grid.x_lo, grid.x_hi) & F.col("y").between(grid.y_lo, grid.y_hi))
    return strongest_surges(inside.groupBy(F.col("x").cast("int").alias("x"), F.col("y").cast("int").alias("y"), "day")
                            .agg(F.count("*").alias("n")))


def hotspot_significant_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that are hot spots at the 5% one-sided level, with p-values."""
    return G.significant_hot_cells(G.gi_star_scores(_counts(spark, tables_dir)))


def hot_cell_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Significant hot cells grouped into connected space-time clusters.

    Cells are adjacent when each index differs by at most 1.  Each hot cell
    sends its id to its 26 neighbour positions; an equi-join with the hot
    cells gives the edges, and connected components labels each cluster by
    its smallest cell.
    """
    grid = G.DEFAULT_GRID
    hot = G.significant_hot_cells(G.gi_star_scores(_counts(spark, tables_dir, grid), grid))
    hot = materialized(hot.select("x", "y", "z", G.cell_id(grid).alias("id")))
    probes = (hot.withColumn("_o", F.explode(G.block_offsets()))
              .select(F.col("id").alias("src"), (F.col("x") + F.col("_o.dx")).alias("x"),
                      (F.col("y") + F.col("_o.dy")).alias("y"), (F.col("z") + F.col("_o.dz")).alias("z")))
    edges = probes.join(hot.select("x", "y", "z", F.col("id").alias("dst")), ["x", "y", "z"])
    comps = connected_components(edges.where(F.col("src") < F.col("dst")), "src", "dst")
    labelled = hot.join(comps.withColumnRenamed("node", "id"), "id", "left").select(
        "x", "y", "z", "id", F.coalesce(F.col("component"), F.col("id")).alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labelled.join(sizes, "component").select(
        "x", "y", "z", *G.cell_from_id(F.col("component"), grid, prefix="cluster_"), "cluster_size")


def hotspot_persistence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 0.01-degree location, on how many days of the month axis it is a
    significant hot spot (gi >= 1.96), with its strongest and mean score.

    A location hot on many days is a standing demand centre; one hot on a
    single day is an event.  Only locations with at least one hot day appear.
    """
    hot = G.significant_hot_cells(G.gi_star_scores(_counts(spark, tables_dir)))
    return hot.groupBy("x", "y").agg(F.count(F.lit(1)).alias("hot_days"),
                                     F.sum("cnt").alias("pickups_on_hot_days"),
                                     F.max("gi").alias("max_gi"), F.avg("gi").alias("mean_gi"))


def zone_hot_cell_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable zone, the significant hot cells whose centre lies inside it."""
    grid = G.DEFAULT_GRID
    hot = G.significant_hot_cells(G.gi_star_scores(_counts(spark, tables_dir, grid), grid))
    centres = hot.select(((F.col("x") + 0.5) * grid.step).alias("x"),
                         ((F.col("y") + 0.5) * grid.step).alias("y"))
    zones = zone_rects(spark, tables_dir)
    pairs = range_join(zones, centres).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("hot_cells"))
    return zones.join(pairs, "zone_id", "left").select(
        "zone_id", "rectangle", F.coalesce(F.col("hot_cells"), F.lit(0)).cast("bigint").alias("hot_cells"))


def trip_quality_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validation summary of the raw trip feed, stored next to the loaded events.

    Four checks come from one pass over the feed; repeated rows need a
    grouping by every column, which enters as a scalar subquery.
    """
    grid = G.DEFAULT_GRID
    raw = trips(spark, tables_dir)
    out = out_dir or fresh_dir(spark, "trip_quality_report")
    load_trip_events(raw).rows.write.parquet(f"{out}/events")
    ev = with_event(raw.select("pickup_at", "pickup_point"))
    flags = ev.select(
        F.col("ts").isNull().alias("bad_time"), F.col("x").isNull().alias("bad_point"),
        F.floor(F.col("x") / grid.step).alias("x"), F.floor(F.col("y") / grid.step).alias("y"),
        grid.time_index(F.col("ts")).alias("z"))
    outside = ~F.col("bad_time") & ~F.col("bad_point") & ~G.in_study_area(grid)
    repeated = (raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
                .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint")).scalar())
    single = flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("bad_time")).alias("bad_pickup_time"),
        F.count_if(F.col("bad_point")).alias("bad_pickup_point"),
        F.count_if(outside).alias("outside_study_area")).withColumn("repeated_rows", repeated)
    checks = ("rows", "repeated_rows", "bad_pickup_time", "bad_pickup_point", "outside_study_area")
    summary = single.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(name).cast("bigint").alias("n_rows"))
        for name in checks])).alias("c")).select("c.*")
    summary.write.parquet(f"{out}/quality")
    return spark.read.parquet(f"{out}/quality")


def approx_daily_pickup_cells(spark: SparkSession, tables_dir: str,
                              rsd: float | None = None) -> DataFrame:
    """Distinct 0.01-degree pickup cells per calendar day.

    Exact by default: (day, cell) pairs are made distinct with a map-side
    combine, then counted per day.  With ``rsd`` set, a HyperLogLog++ sketch
    of that relative standard deviation is used instead.
    """
    ev = pickup_events(spark, tables_dir)
    cells = ev.select(F.to_date("ts").alias("day"), F.floor(F.col("x") / 0.01).alias("cx"),
                      F.floor(F.col("y") / 0.01).alias("cy"))
    if rsd is not None:
        return cells.groupBy("day").agg(
            F.approx_count_distinct(F.struct("cx", "cy"), rsd).cast("double").alias("distinct_cells"))
    return cells.distinct().groupBy("day").agg(
        F.count(F.lit(1)).cast("double").alias("distinct_cells"))


def approx_heavy_cells(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Spatial cells holding at least ``share`` of all readable pickups.

    Counting per cell combines map-side, so each task ships one partial count
    per cell it saw; the total enters as a scalar subquery.  The counts
    returned are exact, which is within any error bound.
    """
    p = pickups(spark, tables_dir)
    cells = p.select(F.floor(F.col("x") / 0.01).alias("x"), F.floor(F.col("y") / 0.01).alias("y"))
    counts = cells.groupBy("x", "y").agg(F.count(F.lit(1)).alias("est_count"))
    total = p.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_count") >= F.lit(share) * total)


_GRID = Q.grid_cte()

CELLS_OF_PICKUPS_SQL = f"""WITH ev AS ({Q.events()})
SELECT trip_id, CAST(floor(x / 0.01e0) AS BIGINT) AS x, CAST(floor(y / 0.01e0) AS BIGINT) AS y,
  CAST(day(ts) AS INT) AS z FROM ev"""

CLIPPED_CELLS_SQL = f"""WITH {_GRID}
SELECT trip_id, CAST(x AS INT) AS x, CAST(y AS INT) AS y, z FROM cells
WHERE x BETWEEN -7450 AND -7370 AND y BETWEEN 4050 AND 4090 AND z BETWEEN 1 AND 31"""

CELL_COUNTS_SQL = f"WITH {_GRID} SELECT x, y, z, cnt FROM counts"

GRID_MOMENTS_SQL = f"WITH {_GRID} SELECT CAST(102951 AS BIGINT) AS n, mean, std FROM moments"

NEIGHBORHOOD_SUMS_SQL = f"WITH {_GRID} SELECT x, y, z, sum_w, w FROM sums"

GI_STAR_SCORES_SQL = f"WITH {_GRID} SELECT x, y, z, cnt, sum_w, w, gi FROM scored"

HOTSPOT_RANKING_SQL = f"""WITH {_GRID}
SELECT row_number() OVER (ORDER BY gi DESC NULLS LAST, x, y, z) AS rank, x, y, z FROM scored"""

HOTSPOT_RANKING_DAY_OF_YEAR_SQL = f"""WITH {Q.grid_cte(z='dayofyear(ts)', z_hi=366)}
SELECT row_number() OVER (ORDER BY gi DESC NULLS LAST, x, y, z) AS rank, x, y, z FROM scored"""

HOTSPOT_RANKING_FINE_GRID_SQL = f"""WITH {Q.grid_cte(step='0.005e0', x_lo=-14900, x_hi=-14740,
                                                 y_lo=8100, y_hi=8180)}
SELECT row_number() OVER (ORDER BY gi DESC NULLS LAST, x, y, z) AS rank, x, y, z FROM scored"""

HOTSPOT_TOP_50_SQL = f"""WITH {_GRID}
SELECT * FROM (SELECT row_number() OVER (ORDER BY gi DESC NULLS LAST, x, y, z) AS rank,
  x, y, z, cnt, gi FROM scored) WHERE rank <= 50"""

# The upper tail uses the polynomial of Abramowitz and Stegun 26.2.17 (absolute
# error below 7.5e-8), a different approximation from the job's.
SIGNIFICANT_HOT_CELLS_SQL = f"""WITH {_GRID},
hot AS (SELECT *, 1.0 / (1.0 + 0.2316419 * gi) AS t FROM scored WHERE gi >= 1.96)
SELECT x, y, z, cnt, gi, exp(-gi * gi / 2.0) / sqrt(2.0 * pi()) * t * (0.319381530 + t * (-0.356563782
  + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429)))) AS p_value FROM hot"""

ZONE_HOT_CELLS_SQL = f"""WITH {_GRID},
hot AS (SELECT (x + 0.5) * 0.01e0 AS cx, (y + 0.5) * 0.01e0 AS cy FROM scored WHERE gi >= 1.96),
z AS ({Q.rects('zones', 'zone_id')})
SELECT z.zone_id, z.rectangle, CAST(count(hot.cx) AS BIGINT) AS hot_cells
FROM z LEFT JOIN hot ON hot.cx BETWEEN z.min_x AND z.max_x AND hot.cy BETWEEN z.min_y AND z.max_y
GROUP BY z.zone_id, z.rectangle"""

TRIP_QUALITY_SQL = f"""WITH parsed AS (
  SELECT {Q.wall_time('pickup_at')} AS ts, x, y FROM
  ({Q.parsed_points('trip_records', 'pickup_at', 'pickup_point')})),
flags AS (SELECT ts IS NULL AS bad_time, x IS NULL AS bad_point, floor(x / 0.01e0) AS cx,
  floor(y / 0.01e0) AS cy, day(ts) AS cz FROM parsed),
agg AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE bad_time) AS n_time,
  count(*) FILTER (WHERE bad_point) AS n_point,
  count(*) FILTER (WHERE NOT bad_time AND NOT bad_point AND NOT (cx BETWEEN -7450 AND -7370
    AND cy BETWEEN 4050 AND 4090 AND cz BETWEEN 1 AND 31)) AS n_out FROM flags),
rep AS (SELECT (SELECT count(*) FROM trip_records)
  - (SELECT count(*) FROM (SELECT DISTINCT * FROM trip_records)) AS n_rep)
SELECT 'rows' AS check_name, CAST(n_all AS BIGINT) AS n_rows FROM agg
UNION ALL SELECT 'repeated_rows', CAST(n_rep AS BIGINT) FROM rep
UNION ALL SELECT 'bad_pickup_time', CAST(n_time AS BIGINT) FROM agg
UNION ALL SELECT 'bad_pickup_point', CAST(n_point AS BIGINT) FROM agg
UNION ALL SELECT 'outside_study_area', CAST(n_out AS BIGINT) FROM agg"""

APPROX_HEAVY_CELLS_SQL = f"""WITH p AS ({Q.points('trip_records', 'trip_id', 'pickup_point')}),
c AS (SELECT CAST(floor(x / 0.01e0) AS BIGINT) AS x, CAST(floor(y / 0.01e0) AS BIGINT) AS y,
  count(*) AS est_count FROM p GROUP BY ALL)
SELECT x, y, CAST(est_count AS BIGINT) AS est_count FROM c
WHERE est_count >= 0.01e0 * (SELECT count(*) FROM p)"""

HOTSPOT_PERSISTENCE_SQL = f"""WITH {_GRID}
SELECT x, y, count(*) AS hot_days, CAST(sum(cnt) AS BIGINT) AS pickups_on_hot_days, max(gi) AS max_gi,
  avg(gi) AS mean_gi FROM scored WHERE gi >= 1.96 GROUP BY x, y"""

ZONE_WEEKLY_HOTSPOTS_SQL = f"""WITH ev AS (SELECT x, y, CAST(date_trunc('week', ts) AS DATE) AS week,
  floor(x / 0.01e0) AS cx, floor(y / 0.01e0) AS cy FROM ({Q.events()})
  WHERE floor(x / 0.01e0) BETWEEN -7450 AND -7370 AND floor(y / 0.01e0) BETWEEN 4050 AND 4090),
cnt AS (SELECT week, cx, cy, CAST(count(*) AS DOUBLE) AS c FROM ev GROUP BY ALL),
wk AS (SELECT DISTINCT week FROM ev),
m AS (SELECT n, s1 / n AS mean, sqrt(greatest(s2 / n - (s1 / n) * (s1 / n), 0)) AS std FROM (SELECT sum(c) AS s1,
  sum(c * c) AS s2, 3321e0 * count(DISTINCT week) AS n FROM cnt)),
z AS (SELECT *, greatest(floor(min_x / 0.01e0) - 1, -7450) AS x1, least(floor(max_x / 0.01e0) + 1, -7370) AS x2,
  greatest(floor(min_y / 0.01e0) - 1, 4050) AS y1, least(floor(max_y / 0.01e0) + 1, 4090) AS y2
  FROM ({Q.rects('zones', 'zone_id')})),
p AS (SELECT zone_id, week, x1, x2, y1, y2, CAST(count(*) AS BIGINT) AS pickups FROM z JOIN ev
  ON x BETWEEN min_x AND max_x AND y BETWEEN min_y AND max_y GROUP BY ALL),
s AS (SELECT p.*, (SELECT sum(c) FROM cnt WHERE cx BETWEEN x1 AND x2 AND cy BETWEEN y1 AND y2
    AND abs(date_diff('day', cnt.week, p.week)) <= 7) AS sum_w,
  (x2 - x1 + 1) * (y2 - y1 + 1)
    * (SELECT count(*) FROM wk WHERE abs(date_diff('day', wk.week, p.week)) <= 7) AS w FROM p),
g AS (SELECT s.*, CASE WHEN std > 0 AND w < n THEN (sum_w - mean * w) / (std * sqrt((n * w - w * w) / (n - 1))) END AS gi
  FROM s, m)
SELECT zone_id, week, row_number() OVER (PARTITION BY week ORDER BY gi DESC NULLS LAST, zone_id) AS rank,
  pickups, gi FROM g"""

DEMAND_SURGES_SQL = f"""WITH ev AS ({Q.events()}),
d AS (SELECT CAST(floor(x / 0.01e0) AS INT) AS x, CAST(floor(y / 0.01e0) AS INT) AS y, CAST(ts AS DATE) AS day,
  count(*) AS n FROM ev WHERE floor(x / 0.01e0) BETWEEN -7450 AND -7370 AND floor(y / 0.01e0) BETWEEN 4050 AND 4090
  GROUP BY ALL),
t AS (SELECT day, sum(n) AS all_n, sum(sum(n)) OVER (ORDER BY day) AS upto FROM d GROUP BY day),
c AS (SELECT d.*, upto, upto - all_n AS before, sum(n) OVER (PARTITION BY x, y ORDER BY day) AS own,
  sum(n) OVER (PARTITION BY x, y) AS cell_n, (SELECT CAST(sum(n) AS DOUBLE) FROM d) AS total FROM d JOIN t USING (day)),
spans AS (SELECT a.x, a.y, a.day AS first_day, b.day AS last_day, CAST(b.own - a.own + a.n AS BIGINT) AS pickups,
  CAST(a.cell_n AS DOUBLE) * (b.upto - a.before) / a.total AS expected, a.total
  FROM c a JOIN c b ON a.x = b.x AND a.y = b.y AND a.day <= b.day),
s AS (SELECT *, pickups * ln(pickups / expected) + (total - pickups) * ln((total - pickups) / (total - expected)) AS strength
  FROM spans WHERE pickups > expected)
SELECT x, y, first_day, last_day, pickups, expected, strength FROM (
  SELECT *, max(strength) OVER (PARTITION BY x, y) AS most FROM s) WHERE strength >= most * (1 - 1e-7)
QUALIFY row_number() OVER (PARTITION BY x, y ORDER BY last_day - first_day, first_day) = 1"""
