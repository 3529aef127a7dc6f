"""Loading the forum tables from header CSV files with fixed schemas.

The files follow the usual bulk-copy conventions: a header line, fields with a
comma, quote, CR or LF enclosed in double quotes with inner quotes doubled, an
unquoted empty field for NULL and ``""`` for the empty string.  Columns bind by
position to the fixed schema, and one value that does not fit its column fails
the whole load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tessera.session import ensure_checkpoint_dir
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

AUTHORS = StructType([
    StructField("author_id", LongType()),
    StructField("author_name", StringType()),
    StructField("created_utc", TimestampNTZType()),
])
SUBREDDITS = StructType([
    StructField("subreddit_id", LongType()),
    StructField("display_name", StringType()),
    StructField("title", StringType()),
    StructField("created_utc", TimestampNTZType()),
    StructField("subscribers", LongType()),
])
SUBMISSIONS = StructType([
    StructField("submission_id", LongType()),
    StructField("author_id", LongType()),
    StructField("subreddit_id", LongType()),
    StructField("title", StringType()),
    StructField("score", IntegerType()),
    StructField("created_utc", TimestampNTZType()),
    StructField("num_comments", IntegerType()),
])
COMMENTS = StructType([
    StructField("comment_id", LongType()),
    StructField("submission_id", LongType()),
    StructField("author_id", LongType()),
    StructField("body", StringType()),
    StructField("score", IntegerType()),
    StructField("created_utc", TimestampNTZType()),
])

# Parents before children, the order in which the tables are loaded.
FORUM_SCHEMAS: dict[str, StructType] = {
    "authors": AUTHORS,
    "subreddits": SUBREDDITS,
    "submissions": SUBMISSIONS,
    "comments": COMMENTS,
}

# Unquoted empty fields are read as this marker and turned into NULL, while a
# quoted "" stays the empty string.  The marker is a control character that
# cannot appear unquoted in the files.
_NULL_MARKER = "\u0001"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": _NULL_MARKER,
    "emptyValue": "",
    "timestampNTZFormat": TIME_FORMAT,
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "timestampNTZFormat": TIME_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def load_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read header CSV at ``path`` binding columns by position to ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_typed_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as header CSV in the conventions :func:`load_typed_csv` reads."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def load_forum_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Load the four forum tables, parents first.

    Each table is validated as it loads: every column is parsed, so a value
    that does not fit its type raises before the next table is read.  The
    returned DataFrames are checkpointed, so later jobs do not parse again.
    """
    ensure_checkpoint_dir(spark)
    loaded: dict[str, DataFrame] = {}
    for name, schema in FORUM_SCHEMAS.items():
        df = load_typed_csv(spark, paths[name], schema)
        loaded[name] = df.checkpoint(eager=True)
    return loaded
