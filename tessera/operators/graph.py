"""Graph jobs on edge tables: connected components and weighted PageRank.

Both are iterative.  The loop runs on the driver, but only decides when to
stop; every round is a set of DataFrame joins and aggregations, and the
lineage is cut each round with ``checkpoint()`` into the shared checkpoint
folder, so a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        e.select(F.col("v").alias("a"), F.col("u").alias("b")))


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).where(
        F.col("u") != F.col("v")).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    both = _both_ways(e)
    m = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return _canonical(both.where(F.col("b") > F.col("a")).join(m, "a"), "m", "b")


def _small_star(e: DataFrame) -> DataFrame:
    smaller = _both_ways(e).where(F.col("b") < F.col("a"))
    m = smaller.groupBy("a").agg(F.min("b").alias("m"))
    linked = smaller.join(m, "a")
    to_neighbours = linked.select("m", "b")
    to_self = m.select("m", F.col("a").alias("b"))
    return _canonical(to_neighbours.unionByName(to_self), "m", "b")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is the
    smallest node id of its connected component.

    Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014) until the edge
    set stops changing; it then is a set of stars centred on each component's
    smallest node.  Node ids must be non-NULL integers; NULL ends are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _canonical(edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()), src, dst)
    e = e.checkpoint(eager=True)
    n = e.count()
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(e)).checkpoint(eager=True)
        m = nxt.count()
        same = m == n and nxt.join(e, ["u", "v"], "left_anti").limit(1).count() == 0
        e, n = nxt, m
        if same:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = _both_ways(e)
    return both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")).select(
        F.col("a").alias("node"), "component")


def weighted_pagerank(edges: DataFrame, src: str = "src", dst: str = "dst",
                      weight: str = "weight", damping: float = 0.85,
                      tol: float = 1e-6, max_iter: int = 500,
                      check_every: int = 5) -> DataFrame:
    """``(node, pagerank)`` by power iteration; scores sum to 1.

    ``PR(v) = (1 - d) / N + d * (sum_u PR(u) w(u, v) / out(u)
    + sum_{dangling u} PR(u) / N)`` over the N nodes on any edge.  Iteration
    stops when the largest change of a score over one step falls below
    ``tol`` times the score; without that after ``max_iter`` steps it raises.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
         .groupBy(F.col(src).alias("s"), F.col(dst).alias("t"))
         .agg(F.sum(F.col(weight).cast("double")).alias("w"))).checkpoint(eager=True)
    out = e.groupBy("s").agg(F.sum("w").alias("out_w"))
    trans = e.join(out, "s").select("s", "t", (F.col("w") / F.col("out_w")).alias("p"))
    # Edges stay laid out by source, so that only the scores move in each round.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    trans = trans.repartition(tasks, "s").persist()
    nodes = e.select(F.col("s").alias("node")).unionByName(
        e.select(F.col("t").alias("node"))).distinct()
    nodes = nodes.join(out.select(F.col("s").alias("node"), F.lit(False).alias("dangling")),
                       "node", "left").select(
        "node", F.col("dangling").isNull().alias("dangling")).checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        trans.unpersist()
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("pr"))
    for i in range(1, max_iter + 1):
        # ranks is a checkpoint, so the subquery and the join below each read
        # it once and the plan does not grow with the number of rounds.
        dangling_mass = ranks.agg(F.coalesce(F.sum(F.when(F.col("dangling"), F.col("pr"))),
                                             F.lit(0.0))).scalar()
        contrib = (trans.join(ranks.select(F.col("node").alias("s"), "pr"), "s")
                   .groupBy(F.col("t").alias("node")).agg(F.sum(F.col("p") * F.col("pr")).alias("c")))
        new = ranks.join(contrib, "node", "left").select(
            "node", "dangling",
            ((1.0 - damping) / n + damping * (F.coalesce(F.col("c"), F.lit(0.0))
                                              + dangling_mass / n)).alias("pr"),
            F.col("pr").alias("_old")).checkpoint(eager=True)
        ranks = new.drop("_old")
        if i % check_every == 0:
            change = new.agg(F.max(F.abs(F.col("pr") - F.col("_old")) / F.col("pr"))).first()[0]
            if change is not None and change < tol:
                break
    else:
        trans.unpersist()
        raise RuntimeError("PageRank did not converge")
    trans.unpersist()
    return ranks.select("node", F.col("pr").alias("pagerank"))
