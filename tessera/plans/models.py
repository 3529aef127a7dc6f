"""Learning jobs over the trip feed and the forum tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import models as M
from tessera.plans.inputs import pickup_events, pickups
from tessera.session import fresh_dir
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)


def pickup_kmeans(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Twenty clusters of all readable pickups, as candidate taxi-stand sites."""
    centres, _ = M.kmeans_centres(pickups(spark, tables_dir), k=k)
    return centres


def cell_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day pickups per 0.01-degree cell, learned from past daily counts;
    returns the held-out days with the prediction and the naive baseline."""
    out = fresh_dir(spark, "cell_demand_forecast")
    M.demand_features(M.daily_cell_series(pickup_events(spark, tables_dir))).write.parquet(
        f"{out}/features")
    scored, metrics = M.fit_demand_forecast(spark.read.parquet(f"{out}/features"))
    log.info("cell demand forecast on held-out days: %s", metrics)
    return scored


def comment_volume_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comment count of a submission predicted from its community, posting
    hour, title and score; returns the held-out submissions."""
    out = fresh_dir(spark, "comment_volume_model")
    M.comment_volume_features(read_table(spark, tables_dir, "submissions"),
                              read_table(spark, tables_dir, "comments")).write.parquet(f"{out}/features")
    scored, metrics = M.fit_comment_volume(spark.read.parquet(f"{out}/features"))
    log.info("comment volume model on held-out submissions: %s", metrics)
    return scored
