import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="tessera-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def forum(spark):
    # made-up forum rows for the test
    authors = spark.createDataFrame([(1, "ann", None), (2, "bob", None), (3, "bob", None), (4, "dee", None)],
                                    "author_id long, author_name string, created_utc timestamp_ntz")
    subreddits = spark.createDataFrame([(10, "a", None, None, None), (20, "b", None, None, None),
                                        (30, "c", None, None, None)],
                                       "subreddit_id long, display_name string, title string, "
                                       "created_utc timestamp_ntz, subscribers long")
    def day(d):
        return dt.datetime(2024, 1, d, 10)

    submissions = spark.createDataFrame([
        (100, 1, 10, "t", 4, day(1), 2), (101, 2, 10, "t", None, day(2), 2),
        (102, 1, 20, "t", 0, None, None)],
        "submission_id long, author_id long, subreddit_id long, title string, score int, "
        "created_utc timestamp_ntz, num_comments int")
    comments = spark.createDataFrame([
        (1000, 100, 2, "x", 1, day(2)), (1001, 100, 3, "y", 1, day(3)), (1002, 101, 1, "", 1, day(3))],
        "comment_id long, submission_id long, author_id long, body string, score int, "
        "created_utc timestamp_ntz")
    return authors, subreddits, submissions, comments
