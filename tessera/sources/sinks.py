"""Replacing and re-laying-out stored tables.

Parquet folders cannot be replaced atomically in place, and a plan must never
overwrite the folder it reads.  So every write goes to a new version folder and
the catalog entry is then pointed at it in one metadata step
(``ALTER TABLE ... SET LOCATION``); readers see either the old or the new
version, never a half-written one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def materialize_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Store ``df`` as the new version of catalog table ``table`` under ``root``.

    Running it again with the same input leaves the same table: the previous
    version is replaced as a whole, not appended to.
    """
    spark = df.sparkSession
    location = f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quoted(table)} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {_quoted(table)}")
    else:
        spark.sql(f"CREATE TABLE {_quoted(table)} USING parquet LOCATION '{location}'")
    return spark.table(table)


def write_clustered(df: DataFrame, table: str, location: str, by: list[str],
                    files: int | None = None, bloom_filter_columns: tuple[str, ...] = ()) -> DataFrame:
    """Rewrite ``df`` sorted by ``by`` over about ``files`` files that each hold one range of it.

    The ranges run over all columns of ``by``, so a first value with half of all
    rows is written by many tasks and takes several files, while a lookup still
    skips the files of other values by their Parquet min/max statistics.  The
    table's properties record the columns.  Columns in ``bloom_filter_columns``
    get Parquet bloom filters, which let point lookups on them skip row groups
    although the table is not sorted by them.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartitionByRange(n, *by).sortWithinPartitions(*by).write
    for c in bloom_filter_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.mode("errorifexists").option("path", location).saveAsTable(table)
    spark.sql(f"ALTER TABLE {_quoted(table)} SET TBLPROPERTIES "
              f"('clustering.columns' = '{','.join(by)}')")
    return spark.table(table)
