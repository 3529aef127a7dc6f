"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_dir


def in_short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` texts at once to Python workers of this session.

    Spark's default of 10,000 rows suits numbers; texts of that number would
    take hundreds of megabytes in every worker.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Cuts the lineage: what several later steps read is computed once, and a
    lost executor re-reads files instead of repeating the work.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
