"""Forum report jobs over the ``authors``, ``subreddits``, ``submissions`` and
``comments`` tables, and the jobs that store tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import reports as R
from tessera.operators.graph import connected_components, weighted_pagerank
from tessera.session import fresh_dir
from tessera.sources.sinks import materialize_table as _materialize
from tessera.sources.sinks import write_clustered as _write_clustered
from tessera.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def community_comment_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 1: comment volume per community, ranked."""
    return R.community_comment_volume(*_t(spark, tables_dir, "subreddits", "submissions", "comments"))


def author_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 2: submissions plus comments of every author, ranked."""
    return R.author_activity(*_t(spark, tables_dir, "authors", "submissions", "comments"))


def author_activity_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions and comments of every author by calendar month, ranked within the month."""
    return R.author_activity_by_month(*_t(spark, tables_dir, "authors", "submissions", "comments"))


def discussion_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 3: submissions by stored comment count and score."""
    return R.discussion_intensity(*_t(spark, tables_dir, "submissions", "subreddits", "authors"))


def daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 4: days ranked by submissions plus comments."""
    return R.daily_activity(*_t(spark, tables_dir, "submissions", "comments"))


def community_author_contribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report 5: comments per community and author name."""
    return R.community_author_contribution(
        *_t(spark, tables_dir, "comments", "submissions", "subreddits", "authors"))


def top_authors_per_subreddit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most active commenting author names of each community."""
    return R.top_authors_per_subreddit(
        *_t(spark, tables_dir, "comments", "submissions", "subreddits", "authors"))


def stored_comment_count_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions whose stored comment count disagrees with the comment rows."""
    return R.stored_comment_count_drift(*_t(spark, tables_dir, "submissions", "comments"))


def subreddit_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily submissions and comments per community."""
    return R.subreddit_daily_activity(*_t(spark, tables_dir, "submissions", "comments"))


def namesake_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author names shared by several author ids."""
    return R.namesake_authors(read_table(spark, tables_dir, "authors"))


def approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct commenting authors per community."""
    return R.approx_distinct_commenters(*_t(spark, tables_dir, "comments", "submissions"))


def approx_comment_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile comment score per community."""
    return R.approx_comment_score_quantiles(*_t(spark, tables_dir, "comments", "submissions"))


def author_interaction_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of authors linked by commenting on each other's posts."""
    edges = R.interaction_edges(*_t(spark, tables_dir, "comments", "submissions"))
    comps = connected_components(edges, "src", "dst")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("author_id"), F.col("component").alias("component_id"), "component_size")


def author_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted PageRank of authors over comment-to-post-author links."""
    edges = R.interaction_edges(*_t(spark, tables_dir, "comments", "submissions"))
    return weighted_pagerank(edges, "src", "dst", "weight").select(
        F.col("node").alias("author_id"), "pagerank")


def community_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many commenters any two communities share."""
    return R.community_overlap(*_t(spark, tables_dir, "comments", "submissions"))


def community_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five communities for every commenter, like those they comment in."""
    return R.community_recommendations(*_t(spark, tables_dir, "comments", "submissions"))


def author_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the authors that started in a month are active in each later one."""
    return R.author_retention(*_t(spark, tables_dir, "submissions", "comments"))


def refresh_reports(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    prefix: str = "forum_") -> DataFrame:
    """Store the five reports as catalog tables, each replacing its previous
    version; return ``(report, n_rows)``."""
    t = tables
    built = {
        "community_comment_volume": R.community_comment_volume(t["subreddits"], t["submissions"],
                                                               t["comments"]),
        "author_activity": R.author_activity(t["authors"], t["submissions"], t["comments"]),
        "discussion_intensity": R.discussion_intensity(t["submissions"], t["subreddits"],
                                                       t["authors"]),
        "daily_activity": R.daily_activity(t["submissions"], t["comments"]),
        "community_author_contribution": R.community_author_contribution(
            t["comments"], t["submissions"], t["subreddits"], t["authors"]),
    }
    counts = []
    for name, df in built.items():
        stored = _materialize(df, f"{prefix}{name}", root)
        counts.append(stored.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report"), "n_rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def forum_reports_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the five stored report tables; run twice, the state is the same."""
    tables = dict(zip(("authors", "subreddits", "submissions", "comments"),
                      _t(spark, tables_dir, "authors", "subreddits", "submissions", "comments")))
    root = fresh_dir(spark, "forum_reports")
    refresh_reports(spark, tables, root)
    return refresh_reports(spark, tables, root)


def materialize_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store submissions as a catalog table twice; the second run replaces the first."""
    root = fresh_dir(spark, "materialize_table")
    subs = read_table(spark, tables_dir, "submissions")
    _materialize(subs, "forum_submissions_copy", root)
    return _materialize(subs, "forum_submissions_copy", root)


def write_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions rewritten clustered by community, then time, with a bloom
    filter on the author id for lookups by author."""
    location = fresh_dir(spark, "write_clustered")
    name = "forum_submissions_by_community_" + location.rsplit("-", 1)[-1]
    return _write_clustered(read_table(spark, tables_dir, "submissions"), name, location,
                            ["subreddit_id", "created_utc"], bloom_filter_columns=("author_id",))


COMMENT_VOLUME_SQL = """SELECT row_number() OVER (ORDER BY total_comments DESC, display_name ASC NULLS LAST,
  subreddit_id) AS rank, * FROM (
  SELECT r.subreddit_id, r.display_name, CAST(count(c.comment_id) AS BIGINT) AS total_comments
  FROM subreddits r JOIN submissions s ON s.subreddit_id = r.subreddit_id
  LEFT JOIN comments c ON c.submission_id = s.submission_id
  GROUP BY r.subreddit_id, r.display_name)"""

AUTHOR_ACTIVITY_SQL = """WITH s AS (SELECT author_id, count(*) AS n FROM submissions GROUP BY author_id),
c AS (SELECT author_id, count(*) AS n FROM comments GROUP BY author_id),
a AS (SELECT a.author_id, a.author_name, CAST(coalesce(s.n, 0) AS BIGINT) AS num_submissions,
  CAST(coalesce(c.n, 0) AS BIGINT) AS num_comments FROM authors a
  LEFT JOIN s ON s.author_id = a.author_id LEFT JOIN c ON c.author_id = a.author_id)
SELECT row_number() OVER (ORDER BY num_submissions + num_comments DESC, author_name ASC NULLS LAST,
  author_id) AS rank, author_id, author_name, num_submissions, num_comments,
  num_submissions + num_comments AS total_activity FROM a"""

AUTHOR_ACTIVITY_BY_MONTH_SQL = """WITH e AS (
  SELECT author_id, CAST(date_trunc('month', created_utc) AS DATE) AS month, 1 AS s, 0 AS c FROM submissions
  UNION ALL SELECT author_id, CAST(date_trunc('month', created_utc) AS DATE), 0, 1 FROM comments),
m AS (SELECT author_id, month, sum(s) AS s, sum(c) AS c FROM e WHERE month IS NOT NULL GROUP BY ALL),
a AS (SELECT a.author_id, a.author_name, m.month, CAST(coalesce(m.s, 0) AS BIGINT) AS num_submissions,
  CAST(coalesce(m.c, 0) AS BIGINT) AS num_comments FROM authors a LEFT JOIN m ON m.author_id = a.author_id)
SELECT row_number() OVER (ORDER BY month ASC NULLS LAST, num_submissions + num_comments DESC,
  author_name ASC NULLS LAST, author_id) AS rank, *, num_submissions + num_comments AS total_activity FROM a"""

DISCUSSION_INTENSITY_SQL = """WITH j AS (SELECT s.submission_id, r.display_name AS subreddit,
  a.author_name AS author, s.title, s.score, CAST(coalesce(s.num_comments, 0) AS INT) AS num_comments,
  CAST(coalesce(s.num_comments, 0) AS DOUBLE) / CAST(greatest(coalesce(s.score, 1), 1) AS DOUBLE)
    AS comments_per_score
  FROM submissions s JOIN subreddits r ON r.subreddit_id = s.subreddit_id
  JOIN authors a ON a.author_id = s.author_id)
SELECT row_number() OVER (ORDER BY num_comments DESC, score DESC NULLS FIRST, submission_id,
  subreddit ASC NULLS LAST, author ASC NULLS LAST) AS rank, * FROM j"""

DAILY_ACTIVITY_SQL = """WITH s AS (SELECT CAST(CAST(created_utc AS DATE) AS TIMESTAMP) AS day, count(*) AS n
  FROM submissions WHERE created_utc IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(CAST(created_utc AS DATE) AS TIMESTAMP) AS day, count(*) AS n
  FROM comments WHERE created_utc IS NOT NULL GROUP BY 1),
d AS (SELECT coalesce(s.day, c.day) AS day, CAST(coalesce(s.n, 0) AS BIGINT) AS submissions,
  CAST(coalesce(c.n, 0) AS BIGINT) AS comments FROM s FULL JOIN c ON s.day = c.day)
SELECT row_number() OVER (ORDER BY submissions + comments DESC, day) AS rank, day, submissions,
  comments, submissions + comments AS total_events FROM d"""

_CONTRIBUTION = """SELECT r.display_name AS subreddit, a.author_name AS author,
  CAST(count(*) AS BIGINT) AS comment_count
  FROM comments c JOIN submissions s ON s.submission_id = c.submission_id
  JOIN subreddits r ON r.subreddit_id = s.subreddit_id JOIN authors a ON a.author_id = c.author_id
  GROUP BY r.display_name, a.author_name"""

AUTHOR_CONTRIBUTION_SQL = f"""SELECT row_number() OVER (ORDER BY subreddit ASC NULLS LAST,
  comment_count DESC, author ASC NULLS LAST) AS rank, * FROM ({_CONTRIBUTION})"""

TOP_AUTHORS_SQL = f"""SELECT subreddit, position, author, comment_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY subreddit ORDER BY comment_count DESC,
  author ASC NULLS LAST) AS INT) AS position FROM ({_CONTRIBUTION})) WHERE position <= 3"""

COMMENT_COUNT_DRIFT_SQL = """SELECT submission_id, stored, actual, actual - stored AS drift FROM (SELECT s.submission_id,
  CAST(coalesce(s.num_comments, 0) AS INT) AS stored,
  CAST((SELECT count(*) FROM comments c WHERE c.submission_id = s.submission_id) AS BIGINT) AS actual
  FROM submissions s) WHERE stored <> actual"""

SUBREDDIT_DAILY_SQL = """WITH s AS (SELECT subreddit_id, CAST(created_utc AS DATE) AS day, count(*) AS n
  FROM submissions WHERE created_utc IS NOT NULL GROUP BY ALL),
c AS (SELECT s.subreddit_id, CAST(c.created_utc AS DATE) AS day, count(*) AS n FROM comments c
  JOIN submissions s ON s.submission_id = c.submission_id WHERE c.created_utc IS NOT NULL GROUP BY ALL)
SELECT coalesce(s.subreddit_id, c.subreddit_id) AS subreddit_id, coalesce(s.day, c.day) AS day,
  CAST(coalesce(s.n, 0) AS BIGINT) AS submissions, CAST(coalesce(c.n, 0) AS BIGINT) AS comments,
  CAST(coalesce(s.n, 0) + coalesce(c.n, 0) AS BIGINT) AS total_events
FROM s FULL JOIN c ON s.subreddit_id = c.subreddit_id AND s.day = c.day"""

NAMESAKES_SQL = """SELECT author_name, CAST(count(DISTINCT author_id) AS BIGINT) AS n_ids,
  min(author_id) AS min_author_id, max(author_id) AS max_author_id FROM authors
WHERE author_name IS NOT NULL GROUP BY author_name HAVING count(DISTINCT author_id) >= 2"""

COMMUNITY_OVERLAP_SQL = """WITH m AS (SELECT DISTINCT s.subreddit_id, c.author_id FROM comments c
  JOIN submissions s ON s.submission_id = c.submission_id WHERE c.author_id IS NOT NULL),
n AS (SELECT subreddit_id, count(*) AS n FROM m GROUP BY subreddit_id),
p AS (SELECT a.subreddit_id AS subreddit_a, b.subreddit_id AS subreddit_b, CAST(count(*) AS BIGINT) AS shared
  FROM m a JOIN m b ON a.author_id = b.author_id AND a.subreddit_id < b.subreddit_id GROUP BY ALL)
SELECT p.*, shared / CAST(x.n + y.n - shared AS DOUBLE) AS jaccard FROM p
JOIN n x ON x.subreddit_id = subreddit_a JOIN n y ON y.subreddit_id = subreddit_b"""

COMMUNITY_RECOMMENDATIONS_SQL = """WITH m AS (SELECT DISTINCT s.subreddit_id, c.author_id FROM comments c
  JOIN submissions s ON s.submission_id = c.submission_id WHERE c.author_id IS NOT NULL AND s.subreddit_id IS NOT NULL),
n AS (SELECT subreddit_id, count(*) AS n FROM m GROUP BY subreddit_id),
p AS (SELECT a.subreddit_id AS a, b.subreddit_id AS b, count(*) AS shared FROM m a
  JOIN m b ON a.author_id = b.author_id AND a.subreddit_id <> b.subreddit_id GROUP BY ALL),
alike AS (SELECT a, b, 1000000 * shared // (x.n + y.n - shared) AS v FROM p
  JOIN n x ON x.subreddit_id = a JOIN n y ON y.subreddit_id = b),
scores AS (SELECT m.author_id, b AS subreddit_id, CAST(sum(v) AS BIGINT) AS score FROM m JOIN alike ON a = m.subreddit_id
  GROUP BY ALL HAVING sum(v) > 0)
SELECT author_id, CAST(row_number() OVER (PARTITION BY author_id ORDER BY score DESC, subreddit_id) AS INT) AS position,
  subreddit_id, score FROM scores ANTI JOIN m USING (author_id, subreddit_id) QUALIFY position <= 5"""

AUTHOR_RETENTION_SQL = """WITH e AS (SELECT author_id, created_utc FROM submissions UNION ALL
  SELECT author_id, created_utc FROM comments),
a AS (SELECT DISTINCT author_id, CAST(date_trunc('month', created_utc) AS DATE) AS month FROM e
  WHERE author_id IS NOT NULL AND created_utc IS NOT NULL),
c AS (SELECT author_id, min(month) AS cohort FROM a GROUP BY author_id),
n AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT n.cohort, t.month, cohort_size, count(a.author_id) AS active, count(a.author_id) / cohort_size AS retained
FROM n JOIN (SELECT DISTINCT month FROM a) t ON t.month >= n.cohort
JOIN c ON c.cohort = n.cohort LEFT JOIN a ON a.author_id = c.author_id AND a.month = t.month
GROUP BY n.cohort, t.month, cohort_size"""

SUBMISSIONS_AS_GIVEN_SQL = "SELECT * FROM submissions"

COMMENTS_AS_GIVEN_SQL = "SELECT * FROM comments"

REPORT_SIZES_SQL = f"""SELECT 'community_comment_volume' AS report, CAST(count(*) AS BIGINT) AS n_rows
  FROM ({COMMENT_VOLUME_SQL})
UNION ALL SELECT 'author_activity', count(*) FROM ({AUTHOR_ACTIVITY_SQL})
UNION ALL SELECT 'discussion_intensity', count(*) FROM ({DISCUSSION_INTENSITY_SQL})
UNION ALL SELECT 'daily_activity', count(*) FROM ({DAILY_ACTIVITY_SQL})
UNION ALL SELECT 'community_author_contribution', count(*) FROM ({AUTHOR_CONTRIBUTION_SQL})"""
