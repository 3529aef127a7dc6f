"""Learning jobs on Spark ML: k-means placement, next-day demand, comment volume.

Features are built with DataFrame expressions and windows; training and
scoring run in Spark ML on the executors.  Splits into training and held-out
rows are deterministic (by time, or by a hash of the row key), so a rerun
gives the same split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def kmeans_centres(points: DataFrame, k: int = 20, seed: int = 7,
                   max_iter: int = 40) -> tuple[DataFrame, DataFrame]:
    """Cluster ``(x, y)`` points; returns ``(centres, assigned)``.

    ``centres`` has ``cluster_id, centre_x, centre_y, pickups`` (points
    assigned to it); ``assigned`` holds every point with its ``cluster_id``.
    """
    feats = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    feats = feats.persist()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster_id").fit(feats)
    assigned = model.transform(feats).drop("features")
    centres = points.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, centre_x double, centre_y double")
    counts = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("pickups"))
    centres = centres.join(counts, "cluster_id", "left").select(
        "cluster_id", "centre_x", "centre_y",
        F.coalesce("pickups", F.lit(0)).cast("bigint").alias("pickups"))
    feats.unpersist()
    return centres, assigned


def daily_cell_series(events: DataFrame, step: float = 0.01) -> DataFrame:
    """``(cx, cy, day, pickups)`` for every cell with pickups and every day of the
    feed from the cell's first pickup on, zeros included.

    The calendar holds the days that occur in the feed, so a mistyped year adds
    one day and not the centuries up to it.
    """
    counts = events.groupBy(F.floor(F.col("x") / step).alias("cx"), F.floor(F.col("y") / step).alias("cy"),
                            F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("pickups"))
    feed_days = counts.select(F.col("day").cast("string")).distinct().collect()
    calendar = F.array(*[F.lit(day) for day in sorted(r["day"] for r in feed_days if r["day"])])
    first = counts.groupBy("cx", "cy").agg(F.min("day").alias("first"))
    days = first.select("cx", "cy", F.explode(F.filter(
        calendar.cast("array<date>"), lambda d: d >= F.col("first"))).alias("day"))
    return days.join(counts, ["cx", "cy", "day"], "left").withColumn(
        "pickups", F.coalesce(F.col("pickups"), F.lit(0)))


def demand_features(series: DataFrame) -> DataFrame:
    """Per (cell, day): today's count, lags, trailing means, weekday, and the
    label ``next_day`` (the count of the following day, ``next_date``)."""
    w = Window.partitionBy("cx", "cy").orderBy("day")
    trailing7 = w.rowsBetween(-6, 0)
    return (series
            .withColumn("lag1", F.coalesce(F.lag("pickups", 1).over(w), F.lit(0)))
            .withColumn("lag6", F.coalesce(F.lag("pickups", 6).over(w), F.lit(0)))
            .withColumn("mean7", F.avg("pickups").over(trailing7))
            .withColumn("max7", F.max("pickups").over(trailing7))
            .withColumn("mean_all", F.avg("pickups").over(
                w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("sum28", F.sum("pickups").over(w.rowsBetween(-27, 0)))
            .withColumn("next_date", F.lead("day", 1).over(w))
            .withColumn("weekday", F.dayofweek("next_date"))
            .withColumn("next_day", F.lead("pickups", 1).over(w))
            .where(F.col("next_day").isNotNull()))


DEMAND_FEATURES = ["pickups", "lag1", "lag6", "mean7", "max7", "sum28", "mean_all", "weekday"]


def fit_demand_forecast(features: DataFrame, holdout_days: int = 14,
                        seed: int = 7) -> tuple[DataFrame, dict[str, float]]:
    """Train on all but the last ``holdout_days`` days; score the held-out days.

    Returns ``(predictions, metrics)``: held-out rows with ``predicted`` and
    the ``baseline`` (the cell's trailing 7-day mean), and the RMSE of both.
    """
    last = features.agg(F.max("day")).first()[0]
    if last is None:
        raise ValueError("no events to learn from")
    cut = F.date_sub(F.lit(last), holdout_days)
    # The model learns the correction to the trailing 7-day mean, so it starts
    # from the baseline and only moves where the features carry signal.
    features = features.withColumn("residual", F.col("next_day") - F.col("mean7"))
    train = features.where(F.col("day") <= cut)
    test = features.where(F.col("day") > cut)
    assembler = VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="residual", predictionCol="correction",
                       maxIter=20, maxDepth=3, stepSize=0.1, minInstancesPerNode=20, seed=seed)
    model = Pipeline(stages=[assembler, gbt]).fit(train)
    scored = model.transform(test).select(
        "cx", "cy", F.col("next_date").alias("day"), F.col("next_day").alias("actual"),
        F.greatest(F.col("mean7") + F.col("correction"), F.lit(0.0)).alias("predicted"),
        F.col("mean7").cast("double").alias("baseline"))
    m = scored.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.col("baseline") - F.col("actual")) ** 2)).alias("baseline_rmse")).first()
    return scored, {"rmse": m["rmse"], "baseline_rmse": m["baseline_rmse"]}


def comment_volume_features(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per submissions row: community, posting hour, score, title shape, and the
    label ``actual`` (comment rows referring to it)."""
    actual = comments.where(F.col("submission_id").isNotNull()).groupBy("submission_id").agg(
        F.count(F.lit(1)).alias("actual"))
    title = F.coalesce(F.col("title"), F.lit(""))
    return (submissions.join(actual, "submission_id", "left").select(
        "submission_id", F.col("subreddit_id").cast("string").alias("community"),
        F.coalesce(F.hour("created_utc"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.col("score"), F.lit(0)).cast("double").alias("score"),
        F.length(title).cast("double").alias("title_chars"),
        F.size(F.split(F.trim(title), r"\s+")).cast("double").alias("title_words"),
        title.contains("?").cast("double").alias("title_question"),
        F.coalesce(F.col("actual"), F.lit(0)).cast("double").alias("actual")))


# Communities with a feature of their own.
OWN_FEATURES = 500


def with_community_features(rows: DataFrame, train: DataFrame, own: int = OWN_FEATURES) -> DataFrame:
    """``rows`` with ``community_name`` and ``community_mean``, learned from ``train``.

    The ``own`` communities with most training rows keep their name.  All others
    share one name and are told apart by their mean logarithm of comments, so
    the number of features doesn't grow with the communities.
    """
    seen = train.groupBy("community").agg(F.count("*").alias("n"), F.avg("log_actual").alias("mean"))
    named = seen.orderBy(F.col("n").desc(), "community").limit(own).select("community", F.lit(True).alias("named"))
    known = seen.join(F.broadcast(named), "community", "left")
    usual = train.agg(F.avg("log_actual")).first()[0] or 0.0
    # A few rows say little about a community, so its mean starts from that of all.
    mean = (F.col("n") * F.col("mean") + 10 * usual) / (F.col("n") + 10)
    return rows.join(known, "community", "left").withColumns({
        "community_name": F.when(F.col("named"), F.col("community")).otherwise("other"),
        "community_mean": F.when(F.col("named"), 0.0).otherwise(F.coalesce(mean, F.lit(usual)))}).drop("n", "mean", "named")


def fit_comment_volume(features: DataFrame, test_share: float = 0.2,
                       seed: int = 7) -> tuple[DataFrame, dict[str, float]]:
    """Train on a hash split of submission ids; score the held-out share.

    Returns held-out ``(submission_id, actual, predicted)`` and the RMSE of
    the model and of predicting the training mean.
    """
    bucket = F.pmod(F.xxhash64("submission_id"), F.lit(1000)) < int(test_share * 1000)
    features = features.withColumn("log_actual", F.log1p("actual"))
    features = with_community_features(features, features.where(~bucket))
    train = features.where(~bucket)
    test = features.where(bucket)
    stages = [StringIndexer(inputCol="community_name", outputCol="community_ix", handleInvalid="keep"),
              OneHotEncoder(inputCol="community_ix", outputCol="community_vec", handleInvalid="keep"),
              VectorAssembler(inputCols=["community_vec", "hour", "score", "title_chars", "title_words",
                                         "title_question", "community_mean"], outputCol="features"),
              GBTRegressor(featuresCol="features", labelCol="log_actual", predictionCol="log_pred",
                           maxIter=30, maxDepth=4, seed=seed)]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).select(
        "submission_id", "actual", F.greatest(F.expm1("log_pred"), F.lit(0.0)).alias("predicted"))
    mean = train.agg(F.avg("actual")).first()[0] or 0.0
    m = scored.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("actual")) ** 2)).alias("mean_rmse")).first()
    return scored, {"rmse": m["rmse"], "mean_rmse": m["mean_rmse"]}
