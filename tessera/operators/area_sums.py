"""Sums over rectangles of grid cells of any size, from summed-area tables.

A summed-area table holds for each cell the sum over all cells up to it on both
axes (Crow, 1984).  The sum over a rectangle is then that of its last cell less
those left of it and below it, plus the one that was taken away twice: four
look-ups, whether the rectangle covers one cell or the whole grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.grid import Grid


def summed_area(counts: DataFrame, layers: DataFrame, grid: Grid, layer: str) -> DataFrame:
    """``layer, x, y, up_to`` for every cell of the grid in each of ``layers``.

    ``counts`` has ``layer, x, y, cnt`` for cells with events; ``layers`` lists
    each layer once.
    """
    cells = layers.select(layer, F.explode(F.sequence(F.lit(grid.x_lo), F.lit(grid.x_hi))).alias("x")).select(
        "*", F.explode(F.sequence(F.lit(grid.y_lo), F.lit(grid.y_hi))).alias("y"))
    dense = cells.join(counts, [layer, "x", "y"], "left").withColumn("cnt", F.coalesce("cnt", F.lit(0)))
    along_x = dense.withColumn("row_sum", F.sum("cnt").over(Window.partitionBy(layer, "y").orderBy("x")))
    return along_x.select(layer, "x", "y", F.sum("row_sum").over(
        Window.partitionBy(layer, "x").orderBy("y")).alias("up_to"))


def rectangle_sums(rects: DataFrame, table: DataFrame, key: list[str], layer: str) -> DataFrame:
    """``key, layer, sum_w`` of each row of ``rects``: ``key, layer`` and the cells ``x1..x2, y1..y2``.

    Cells before the first of an axis aren't in the table and count as nothing.
    """
    corners = F.explode(F.array(*[
        F.struct(x.alias("x"), y.alias("y"), F.lit(sign).alias("sign")) for x, y, sign in (
            (F.col("x2"), F.col("y2"), 1), (F.col("x1") - 1, F.col("y2"), -1),
            (F.col("x2"), F.col("y1") - 1, -1), (F.col("x1") - 1, F.col("y1") - 1, 1))]))
    asked = rects.select(*key, layer, corners.alias("c")).select(*key, layer, "c.*")
    return asked.join(table, [layer, "x", "y"]).groupBy(*key, layer).agg(
        F.sum(F.col("sign") * F.col("up_to")).alias("sum_w"))
