"""The space-time grid and the Getis-Ord Gi* hotspot statistic.

Events ``(ts, x, y)`` are binned into cells ``x = floor(lon / step)``,
``y = floor(lat / step)`` (double division, so -73.985 is cell -7399 and 0.29
is cell 28) and ``z`` = day of month (or day of year).  The study area bounds
are floored the same way and apply to cell indexes.

Only non-empty cells are ever materialised; the number of grid cells ``N`` is
arithmetic.  The statistic for a cell with neighbourhood sum ``S`` over ``w``
in-bounds cells (3x3x3 block, binary weights, own cell included) is

    gi = (S - mean * w) / (std * sqrt((N * w - w^2) / (N - 1)))

with mean and std the population moments over all ``N`` cells (Ord and Getis,
"Local Spatial Autocorrelation Statistics", Geographical Analysis, 1995).

Neighbourhood sums need no join: each non-empty cell sends its count to the
27 cells of its block, and one aggregation per target adds them up.  The
targets that received their own offset are exactly the non-empty cells.
The moments enter the plan as a scalar subquery, so no table data goes
through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.stats import normal_upper_tail
from tessera.operators.layout import with_global_rank


@dataclass(frozen=True)
class Grid:
    """A space-time grid over a lon/lat study area.

    Defaults: 0.01-degree cells over lon -74.50..-73.70 and lat 40.50..40.90,
    and day of month as the time axis (z 1..31), which gives 81 x 41 x 31 =
    102,951 cells.
    """

    step: float = 0.01
    min_lon: float = -74.50
    max_lon: float = -73.70
    min_lat: float = 40.50
    max_lat: float = 40.90
    time_axis: str = "day_of_month"

    @property
    def x_lo(self) -> int:
        return math.floor(self.min_lon / self.step)

    @property
    def x_hi(self) -> int:
        return math.floor(self.max_lon / self.step)

    @property
    def y_lo(self) -> int:
        return math.floor(self.min_lat / self.step)

    @property
    def y_hi(self) -> int:
        return math.floor(self.max_lat / self.step)

    @property
    def z_lo(self) -> int:
        return 1

    @property
    def z_hi(self) -> int:
        return 366 if self.time_axis == "day_of_year" else 31

    @property
    def n_cells(self) -> int:
        return ((self.x_hi - self.x_lo + 1) * (self.y_hi - self.y_lo + 1)
                * (self.z_hi - self.z_lo + 1))

    def time_index(self, ts: Column) -> Column:
        if self.time_axis == "day_of_year":
            return F.dayofyear(ts)
        if self.time_axis == "day_of_month":
            return F.dayofmonth(ts)
        raise ValueError(f"unknown time axis {self.time_axis!r}")


DEFAULT_GRID = Grid()
FINE_GRID = Grid(step=0.005)
DAY_OF_YEAR_GRID = Grid(time_axis="day_of_year")


def assign_grid_cells(events: DataFrame, grid: Grid = DEFAULT_GRID,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """``(x, y, z)`` cell of every event; no bounds applied."""
    step = F.lit(grid.step)
    return events.select(*keep,
                         F.floor(F.col("x") / step).alias("x"),
                         F.floor(F.col("y") / step).alias("y"),
                         grid.time_index(F.col("ts")).alias("z"))


def in_study_area(grid: Grid) -> Column:
    return (F.col("x").between(grid.x_lo, grid.x_hi)
            & F.col("y").between(grid.y_lo, grid.y_hi)
            & F.col("z").between(grid.z_lo, grid.z_hi))


def clip_study_area(cells: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """Binned rows inside the study area, with cell indexes narrowed to INT.

    The bounds are applied before the cast, so far-away cells never overflow.
    """
    return (cells.where(in_study_area(grid))
                 .withColumns({c: F.col(c).cast("int") for c in ("x", "y", "z")}))


def cell_counts(events: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``(x, y, z, cnt)`` for every non-empty in-bounds cell."""
    cells = clip_study_area(assign_grid_cells(events, grid), grid)
    return cells.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("cnt"))


def _moment_sums(counts: DataFrame) -> Column:
    """A scalar subquery with the sum and the sum of squares of ``cnt``."""
    c = F.col("cnt").cast("double")
    return counts.agg(F.struct(F.coalesce(F.sum(c), F.lit(0.0)).alias("s1"),
                               F.coalesce(F.sum(c * c), F.lit(0.0)).alias("s2"))).scalar()


def mean_and_std(sums: Column, n: Column) -> tuple[Column, Column]:
    mean = sums["s1"] / n
    var = sums["s2"] / n - mean * mean
    return mean, F.sqrt(F.greatest(var, F.lit(0.0)))


def grid_moments(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """One row ``(n, mean, std)`` over all cells of the grid, empty ones included."""
    c = F.col("cnt").cast("double")
    agg = counts.agg(F.coalesce(F.sum(c), F.lit(0.0)).alias("s1"),
                     F.coalesce(F.sum(c * c), F.lit(0.0)).alias("s2"))
    n = float(grid.n_cells)
    mean = F.col("s1") / n
    return agg.select(F.lit(grid.n_cells).cast("bigint").alias("n"),
                      mean.alias("mean"),
                      F.sqrt(F.greatest(F.col("s2") / n - mean * mean, F.lit(0.0))).alias("std"))


def block_offsets() -> Column:
    """The 27 offsets of a 3x3x3 block, own cell included."""
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)])


def _axis_span(c: Column, lo: int, hi: int) -> Column:
    return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1


def block_size(grid: Grid) -> Column:
    """In-bounds cells of the 3x3x3 block around ``(x, y, z)``: 27, 18, 12 or 8."""
    return (_axis_span(F.col("x"), grid.x_lo, grid.x_hi)
            * _axis_span(F.col("y"), grid.y_lo, grid.y_hi)
            * _axis_span(F.col("z"), grid.z_lo, grid.z_hi)).cast("int")


def neighborhood_sums(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``(x, y, z, cnt, sum_w, w)`` for every non-empty cell.

    ``sum_w`` adds the counts of the 3x3x3 block, own cell included; ``w``
    counts the block's in-bounds cells, empty ones included.  z does not wrap.
    """
    scattered = (counts.withColumn("_o", F.explode(block_offsets()))
                 .select((F.col("x") + F.col("_o.dx")).alias("x"),
                         (F.col("y") + F.col("_o.dy")).alias("y"),
                         (F.col("z") + F.col("_o.dz")).alias("z"),
                         "cnt",
                         ((F.col("_o.dx") == 0) & (F.col("_o.dy") == 0)
                          & (F.col("_o.dz") == 0)).alias("_self"))
                 .where(in_study_area(grid)))
    sums = scattered.groupBy("x", "y", "z").agg(
        F.sum(F.when(F.col("_self"), F.col("cnt"))).alias("cnt"),
        F.sum("cnt").alias("sum_w"))
    return sums.where(F.col("cnt").isNotNull()).withColumn("w", block_size(grid))


def gi_score(sum_w: Column, w: Column, mean: Column, std: Column, n: Column) -> Column:
    """Gi* of a neighbourhood of ``w`` of the grid's ``n`` cells that holds ``sum_w`` events.

    NULL where the divisor is zero (std = 0, w = n or n = 1).
    """
    w, sum_w, n = (c.cast("double") for c in (w, sum_w, n))
    divisor = std * F.sqrt(F.try_divide(n * w - w * w, n - 1))
    return F.when(divisor != 0, F.try_divide(sum_w - mean * w, divisor))


def gi_star_scores(counts: DataFrame, grid: Grid = DEFAULT_GRID) -> DataFrame:
    """``(x, y, z, cnt, sum_w, w, gi)`` for every non-empty cell.

    ``gi`` is NULL where its divisor is zero (std = 0 or w = N).  The moments
    come from one scalar subquery over ``counts``, referenced once.
    """
    n = grid.n_cells
    sums = neighborhood_sums(counts, grid).withColumn("_m", _moment_sums(counts))
    mean, std = mean_and_std(F.col("_m"), F.lit(float(n)))
    gi = gi_score(F.col("sum_w"), F.col("w"), mean, std, F.lit(float(n)))
    return sums.withColumn("gi", gi).drop("_m")


def rank_by_score(scores: DataFrame) -> DataFrame:
    """Append ``rank``: gi descending with NULL last, then x, y, z ascending."""
    order = [F.col("gi").desc_nulls_last(), F.col("x").asc(), F.col("y").asc(), F.col("z").asc()]
    return with_global_rank(scores, order)


def significant_hot_cells(scores: DataFrame, z_crit: float = 1.96) -> DataFrame:
    """Cells with ``gi >= z_crit`` and their one-sided p-value ``1 - Phi(gi)``."""
    return (scores.where(F.col("gi") >= F.lit(z_crit))
                  .select("x", "y", "z", "cnt", "gi",
                          normal_upper_tail(F.col("gi")).alias("p_value")))


def cell_id(grid: Grid) -> Column:
    """One BIGINT per cell that orders cells by x, then y, then z."""
    ny = grid.y_hi - grid.y_lo + 1
    nz = grid.z_hi - grid.z_lo + 1
    return (((F.col("x").cast("bigint") - grid.x_lo) * ny + (F.col("y") - grid.y_lo)) * nz
            + (F.col("z") - grid.z_lo))


def cell_from_id(c: Column, grid: Grid, prefix: str = "") -> list[Column]:
    ny = grid.y_hi - grid.y_lo + 1
    nz = grid.z_hi - grid.z_lo + 1
    return [(F.floor(c / (ny * nz)) + grid.x_lo).cast("int").alias(f"{prefix}x"),
            (F.floor(c / nz) % ny + grid.y_lo).cast("int").alias(f"{prefix}y"),
            (c % nz + grid.z_lo).cast("int").alias(f"{prefix}z")]
