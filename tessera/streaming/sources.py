"""Streaming reads of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``.

    The table may be one file, several files named ``<name>-*.parquet`` or
    folders of part files with such names.  Files are picked up as they appear;
    each micro-batch reads at most ``max_files_per_trigger`` new files.
    """
    files = f"{folder.rstrip('/')}/{{{name},{name}-*}}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(files).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(files)
