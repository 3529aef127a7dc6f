"""Headerless delimited text files of points, rectangles and trips.

Point and rectangle files are tab-delimited with the geometry text in the
first field; trip files are ``;``-delimited with the time in field 1 and the
``(x,y)`` point in field 5.  Every field is read as text and then parsed by
the same loaders as the stored tables.  ``on_error='fail'`` raises when any
row is unreadable; ``'drop'`` sets such rows aside in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.geo_text import Loaded, load_points, load_rectangles, load_trip_events


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", quoted: bool = False) -> DataFrame:
    """All fields as strings ``_c0, _c1, ...``; no header.

    With ``quoted``, a field in double quotes may hold separators, line breaks and
    doubled quotes; otherwise a quote is a character like any other.
    """
    quoting = {"quote": '"', "escape": '"', "multiLine": "true"} if quoted else {"quote": ""}
    return spark.read.options(sep=sep, header="false", inferSchema="false", mode="PERMISSIVE", **quoting).csv(path)


def _checked(loaded: Loaded, on_error: str, what: str) -> Loaded:
    if on_error not in ("fail", "drop"):
        raise ValueError("on_error must be 'fail' or 'drop'")
    if on_error == "fail" and loaded.quarantine.limit(1).count():
        raise ValueError(f"unreadable {what} rows; first: {loaded.quarantine.first()}")
    return loaded


def _numbered(df: DataFrame) -> DataFrame:
    # The file position of each row: file, then the offset of its split, then
    # its order inside the split - the same on every read of the same files.
    return df.select("*", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"))


def load_point_file(spark: SparkSession, path: str, on_error: str = "drop") -> Loaded:
    """Typed points from a tab file with ``x,y`` in the first field."""
    raw = _numbered(read_delimited(spark, path))
    loaded = load_points(raw, id_col="line", text_col="_c0", extra=("file", "block"))
    return _checked(loaded, on_error, "point")


def load_rect_file(spark: SparkSession, path: str, on_error: str = "drop") -> Loaded:
    """Typed rectangles from a tab file with ``x1,y1,x2,y2`` in the first field."""
    raw = _numbered(read_delimited(spark, path))
    loaded = load_rectangles(raw, id_col="line", text_col="_c0", extra=("file", "block"))
    return _checked(loaded, on_error, "rectangle")


def load_trip_file(spark: SparkSession, path: str, time_field: int = 1, point_field: int = 5,
                   on_error: str = "drop") -> Loaded:
    """Pickup events from a ``;`` file with the time and point in the given fields."""
    raw = _numbered(read_delimited(spark, path, sep=";"))
    loaded = load_trip_events(raw, id_col="line", time_col=f"_c{time_field}",
                              point_col=f"_c{point_field}")
    return _checked(loaded, on_error, "trip")
