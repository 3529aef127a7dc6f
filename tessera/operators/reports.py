"""Activity reports over the discussion-forum tables.

Tables are taken as given: repeated rows take part as often as they occur
and joins match equal non-NULL ids, so a repeated parent row multiplies its
matches.  Every report counts the big child tables (comments, submissions)
per key *before* joining them, so a hot key - an account that writes a tenth
of all comments, a thread that draws comments all year - is reduced by
map-side partial aggregation instead of being shuffled row by row.
Ranked reports carry a ``rank`` column computed without a single-task window.
Names compare by bytes (case, spaces and Unicode form matter) and NULL names
sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.layout import broadcast_if_small, group_medians, top_k_per_group, with_global_rank
from tessera.operators.likeness import most_alike, numbered
from tessera.session import materialized


def _count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.where(F.col(keys[0]).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def community_comment_volume(subreddits: DataFrame, submissions: DataFrame,
                             comments: DataFrame) -> DataFrame:
    """Comment rows per (subreddit_id, display_name) over inner-joined submissions."""
    per_post = _count_by(comments, "submission_id")
    posts = submissions.select("submission_id", "subreddit_id").join(
        broadcast_if_small(subreddits.select("subreddit_id", "display_name")), "subreddit_id")
    joined = posts.join(per_post, "submission_id", "left")
    volume = joined.groupBy("subreddit_id", "display_name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_comments"))
    ranked = with_global_rank(volume, [F.col("total_comments").desc(),
                                       F.col("display_name").asc_nulls_last(),
                                       F.col("subreddit_id").asc()])
    return ranked.select("rank", "subreddit_id", "display_name", "total_comments")


def author_activity(authors: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Submissions and comments of every authors row, zeros for the inactive."""
    subs = _count_by(submissions, "author_id", name="num_submissions")
    coms = _count_by(comments, "author_id", name="num_comments")
    rows = (authors.select("author_id", "author_name")
            .join(subs, "author_id", "left").join(coms, "author_id", "left")
            .select("author_id", "author_name",
                    F.coalesce("num_submissions", F.lit(0)).cast("bigint").alias("num_submissions"),
                    F.coalesce("num_comments", F.lit(0)).cast("bigint").alias("num_comments")))
    rows = rows.withColumn("total_activity", F.col("num_submissions") + F.col("num_comments"))
    ranked = with_global_rank(rows, [F.col("total_activity").desc(),
                                     F.col("author_name").asc_nulls_last(),
                                     F.col("author_id").asc()])
    return ranked.select("rank", "author_id", "author_name", "num_submissions", "num_comments",
                         "total_activity")


def author_activity_by_month(authors: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Submissions and comments of every authors row per month with any; one row without a month if there is none."""
    dated = lambda df, name: df.where(F.col("author_id").isNotNull() & F.col("created_utc").isNotNull()).groupBy(
        "author_id", F.trunc(F.to_date("created_utc"), "month").alias("month")).agg(F.count("*").alias(name))
    months = dated(submissions, "num_submissions").unionByName(
        dated(comments, "num_comments"), allowMissingColumns=True).groupBy("author_id", "month").agg(
        F.sum("num_submissions").alias("num_submissions"), F.sum("num_comments").alias("num_comments"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    rows = authors.select("author_id", "author_name").join(months, "author_id", "left").select(
        "author_id", "author_name", "month", count("num_submissions"), count("num_comments"))
    rows = rows.withColumn("total_activity", F.col("num_submissions") + F.col("num_comments"))
    ranked = with_global_rank(rows, [F.col("month").asc_nulls_last(), F.col("total_activity").desc(),
                                     F.col("author_name").asc_nulls_last(), F.col("author_id").asc()])
    return ranked.select("rank", *rows.columns)


def discussion_intensity(submissions: DataFrame, subreddits: DataFrame,
                         authors: DataFrame) -> DataFrame:
    """Submissions with stored comments per point of score (score below 1 counts as 1)."""
    subs = broadcast_if_small(subreddits.select("subreddit_id", F.col("display_name").alias("subreddit")))
    auth = authors.select("author_id", F.col("author_name").alias("author"))
    rows = (submissions.join(subs, "subreddit_id").join(auth, "author_id")
            .select("submission_id", "subreddit", "author", "title", "score",
                    F.coalesce("num_comments", F.lit(0)).cast("int").alias("num_comments")))
    rows = rows.withColumn("comments_per_score", F.col("num_comments").cast("double")
                           / F.greatest(F.coalesce(F.col("score"), F.lit(1)), F.lit(1)).cast("double"))
    ranked = with_global_rank(rows, [F.col("num_comments").desc(), F.col("score").desc_nulls_first(),
                                     F.col("submission_id").asc(),
                                     F.col("subreddit").asc_nulls_last(),
                                     F.col("author").asc_nulls_last()])
    return ranked.select("rank", "submission_id", "subreddit", "author", "title", "score",
                         "num_comments", "comments_per_score")


def _day(ts: str) -> F.Column:
    return F.to_date(F.col(ts)).cast("timestamp_ntz")


def daily_activity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Submissions and comments per wall-clock day; days found on either side."""
    s = submissions.where(F.col("created_utc").isNotNull()).groupBy(_day("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"))
    c = comments.where(F.col("created_utc").isNotNull()).groupBy(_day("created_utc").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"))
    days = s.join(c, "day", "full").select(
        "day", F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"))
    days = days.withColumn("total_events", F.col("submissions") + F.col("comments"))
    ranked = with_global_rank(days, [F.col("total_events").desc(), F.col("day").asc()])
    return ranked.select("rank", "day", "submissions", "comments", "total_events")


def contribution_counts(comments: DataFrame, submissions: DataFrame, subreddits: DataFrame,
                        authors: DataFrame) -> DataFrame:
    """Comment rows per (subreddit name, author name) over the inner joins."""
    per_post_author = _count_by(comments.where(F.col("author_id").isNotNull()),
                                "submission_id", "author_id")
    per_sub_author = (per_post_author.join(submissions.select("submission_id", "subreddit_id"),
                                           "submission_id")
                      .groupBy("subreddit_id", "author_id").agg(F.sum("n").alias("n")))
    named = (per_sub_author
             .join(broadcast_if_small(subreddits.select("subreddit_id",
                                                        F.col("display_name").alias("subreddit"))),
                   "subreddit_id")
             .join(authors.select("author_id", F.col("author_name").alias("author")), "author_id"))
    return named.groupBy("subreddit", "author").agg(F.sum("n").cast("bigint").alias("comment_count"))


def community_author_contribution(comments: DataFrame, submissions: DataFrame,
                                  subreddits: DataFrame, authors: DataFrame) -> DataFrame:
    counts = contribution_counts(comments, submissions, subreddits, authors)
    ranked = with_global_rank(counts, [F.col("subreddit").asc_nulls_last(),
                                       F.col("comment_count").desc(),
                                       F.col("author").asc_nulls_last()])
    return ranked.select("rank", "subreddit", "author", "comment_count")


def top_authors_per_subreddit(comments: DataFrame, submissions: DataFrame, subreddits: DataFrame,
                              authors: DataFrame, k: int = 3) -> DataFrame:
    counts = contribution_counts(comments, submissions, subreddits, authors)
    top = top_k_per_group(counts, ["subreddit"], [F.col("comment_count").desc(),
                                                  F.col("author").asc_nulls_last()], k)
    return top.select("subreddit", "position", "author", "comment_count")


def stored_comment_count_drift(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Submissions rows whose stored comment count differs from the comment rows."""
    actual = _count_by(comments, "submission_id", name="actual")
    rows = submissions.select("submission_id", F.coalesce("num_comments", F.lit(0)).cast("int")
                              .alias("stored")).join(actual, "submission_id", "left")
    rows = rows.select("submission_id", "stored",
                       F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"))
    return rows.where(F.col("stored") != F.col("actual")).withColumn(
        "drift", F.col("actual") - F.col("stored"))


def subreddit_daily_activity(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Submissions and comments per (subreddit_id, calendar day)."""
    s = (submissions.where(F.col("created_utc").isNotNull())
         .groupBy("subreddit_id", F.to_date("created_utc").alias("day"))
         .agg(F.count(F.lit(1)).alias("submissions")))
    per_post_day = (comments.where(F.col("created_utc").isNotNull() & F.col("submission_id").isNotNull())
                    .groupBy("submission_id", F.to_date("created_utc").alias("day"))
                    .agg(F.count(F.lit(1)).alias("n")))
    c = (per_post_day.join(submissions.select("submission_id", "subreddit_id"), "submission_id")
         .groupBy("subreddit_id", "day").agg(F.sum("n").alias("comments")))
    rows = s.join(c, ["subreddit_id", "day"], "full").select(
        "subreddit_id", "day",
        F.coalesce("submissions", F.lit(0)).cast("bigint").alias("submissions"),
        F.coalesce("comments", F.lit(0)).cast("bigint").alias("comments"))
    return rows.withColumn("total_events", F.col("submissions") + F.col("comments"))


def namesake_authors(authors: DataFrame) -> DataFrame:
    """Author names carried by two or more distinct author ids."""
    ids = authors.where(F.col("author_name").isNotNull()).select("author_name", "author_id").distinct()
    return (ids.groupBy("author_name").agg(F.count("author_id").alias("n_ids"),
                                           F.min("author_id").alias("min_author_id"),
                                           F.max("author_id").alias("max_author_id"))
            .where(F.col("n_ids") >= 2))


def approx_distinct_commenters(comments: DataFrame, submissions: DataFrame,
                               rsd: float | None = None) -> DataFrame:
    """Distinct comment authors per subreddit with at least one matched comment.

    By default the count is exact: (subreddit, author) pairs are made
    distinct with a map-side combine and then counted, which costs one
    shuffle of distinct pairs.  With ``rsd`` set, a HyperLogLog++ sketch of
    that relative standard deviation is used instead.
    """
    pairs = comments.select("submission_id", "author_id").distinct()
    posts = submissions.select("submission_id", "subreddit_id").distinct()
    joined = pairs.join(posts, "submission_id")
    if rsd is not None:
        return joined.groupBy("subreddit_id").agg(
            F.approx_count_distinct("author_id", rsd).cast("double").alias("distinct_authors"))
    per = joined.select("subreddit_id", "author_id").distinct()
    return per.groupBy("subreddit_id").agg(
        F.count("author_id").cast("double").alias("distinct_authors"))


def approx_comment_score_quantiles(comments: DataFrame, submissions: DataFrame,
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of comment scores per subreddit."""
    scores = (comments.where(F.col("score").isNotNull()).select("submission_id", "score")
              .join(submissions.select("submission_id", "subreddit_id"), "submission_id"))
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    return scores.groupBy("subreddit_id").agg(F.count(F.lit(1)).alias("n_scores"), q.alias("q")).select(
        "subreddit_id", "n_scores", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"))


def interaction_edges(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: comment author to submission author, with the number
    of (comment row, submission row) pairs behind the link."""
    c = _count_by(comments.where(F.col("author_id").isNotNull()), "submission_id", "author_id",
                  name="nc")
    s = _count_by(submissions.where(F.col("author_id").isNotNull()), "submission_id", "author_id",
                  name="ns")
    linked = c.withColumnRenamed("author_id", "src").join(
        s.withColumnRenamed("author_id", "dst"), "submission_id")
    return (linked.where(F.col("src") != F.col("dst"))
            .groupBy("src", "dst").agg(F.sum(F.col("nc") * F.col("ns")).alias("weight")))


def commenters(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Distinct ``(subreddit_id, author_id)`` of comments on known submissions."""
    wrote = comments.where(F.col("author_id").isNotNull()).select("submission_id", "author_id").distinct()
    posts = submissions.where(F.col("subreddit_id").isNotNull()).select("submission_id", "subreddit_id").distinct()
    return wrote.join(posts, "submission_id").select("subreddit_id", "author_id").distinct()


def shared_commenters(members: DataFrame, width: int = 64) -> DataFrame:
    """``(subreddit_a, subreddit_b, shared, either)`` for communities with a commenter in common, each pair once.

    ``members`` comes from :func:`commenters`.  ``shared`` counts those of both
    communities, ``either`` those of one or both.  Commenters with the same
    communities are counted as one row with a number, so the work follows the
    different sets rather than the accounts.  A set's pairs are made in cells of
    at most ``width`` by ``width`` communities, dealt over all tasks: an account
    active everywhere doesn't fill one.
    """
    spark = members.sparkSession
    sizes = members.groupBy("subreddit_id").agg(F.count("*").alias("size"))
    sets = members.groupBy("author_id").agg(F.array_sort(F.collect_list("subreddit_id")).alias("places")).where(
        F.size("places") > 1).groupBy("places").agg(F.count("*").alias("n"))
    last = F.floor((F.size("places") - 1) / width).cast("int")
    cells = (sets.withColumn("i", F.explode(F.sequence(F.lit(0), last)))
             .withColumn("j", F.explode(F.sequence(F.col("i"), last)))
             .select("n", *[F.slice("places", F.col(c) * width + 1, width).alias(c) for c in ("i", "j")])
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "i", "j"))
    pairs = cells.select("n", "j", F.explode("i").alias("subreddit_a")).select(
        "n", "subreddit_a", F.explode("j").alias("subreddit_b")).where("subreddit_a < subreddit_b")
    shared = pairs.groupBy("subreddit_a", "subreddit_b").agg(F.sum("n").alias("shared"))
    for side in ("a", "b"):
        own = sizes.select(F.col("subreddit_id").alias(f"subreddit_{side}"), F.col("size").alias(f"size_{side}"))
        shared = shared.join(broadcast_if_small(own), f"subreddit_{side}")
    return shared.select("subreddit_a", "subreddit_b", "shared",
                         (F.col("size_a") + F.col("size_b") - F.col("shared")).alias("either"))


def community_overlap(comments: DataFrame, submissions: DataFrame, width: int = 64) -> DataFrame:
    """``(subreddit_a, subreddit_b, shared, jaccard)`` for communities with a commenter in common."""
    shared = shared_commenters(materialized(commenters(comments, submissions)), width)
    return shared.select("subreddit_a", "subreddit_b", "shared", (F.col("shared") / F.col("either")).alias("jaccard"))


def community_recommendations(comments: DataFrame, submissions: DataFrame, k: int = 5) -> DataFrame:
    """``(author_id, position, subreddit_id, score)``: up to ``k`` communities that each commenter may like.

    Two communities are alike by the millionths of their commenters that they
    share; a community's score adds up its likeness to those the author
    comments in.  Authors with the same communities get the same answer, which
    is worked out once for all of them.
    """
    members = materialized(commenters(comments, submissions))
    known = numbered(members)
    placed = members.join(broadcast_if_small(known.select("subreddit_id", "place")), "subreddit_id")
    people = materialized(placed.groupBy("author_id").agg(F.array_sort(F.collect_list("place")).alias("places")))
    tastes = materialized(people.groupBy("places").agg(F.min("author_id").alias("taste"), F.count("*").alias("n")))
    best = materialized(most_alike(tastes, known, k))
    asking = people.join(broadcast_if_small(tastes.select("places", "taste")), "places").select("author_id", "taste")
    return asking.join(broadcast_if_small(best), "taste").select("author_id", "position", "subreddit_id", "score")


def author_retention(submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """``(cohort, month, cohort_size, active, retained)``: how many authors that started in a month write in later ones.

    Rows shrink to one per author and month before they are shuffled, so a very
    active account costs no more than others.  The report lists every month in
    which anyone wrote, from the cohort's own on.
    """
    wrote = lambda rows: rows.where("author_id IS NOT NULL AND created_utc IS NOT NULL").select(
        "author_id", F.trunc(F.to_date("created_utc"), "month").alias("month"))
    active = wrote(submissions).unionByName(wrote(comments)).distinct()
    first = F.min("month").over(Window.partitionBy("author_id"))
    counts = materialized(active.withColumn("cohort", first).groupBy("cohort", "month").agg(F.count("*").alias("active")))
    months = counts.agg(F.array_sort(F.collect_set("month"))).scalar()
    sizes = counts.where("cohort = month").select("cohort", F.col("active").alias("cohort_size"), months.alias("months"))
    later = sizes.select("cohort", "cohort_size", F.explode("months").alias("month")).where("month >= cohort")
    return later.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", "cohort_size", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retained"))


def wall_clock_micros(ts: str):
    """Microseconds since 1970 on the wall clock, whatever the session's time zone."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60
    return (F.unix_date(F.to_date(ts)).cast("long") * 86_400_000_000 + seconds.cast("long") * 1_000_000
            + (F.expr(f"extract(SECOND FROM {ts})") * 1_000_000).cast("long"))


def community_health(subreddits: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community: posts, comments, commenters, unanswered posts and the median minutes to a first reply.

    Expects rows that satisfy all constraints.  Comments are counted per post
    before they meet it, and the median comes from ranks over all posts.
    """
    replies = comments.groupBy("submission_id").agg(F.count("*").alias("n"), F.min("created_utc").alias("replied"))
    posts = materialized(submissions.select("submission_id", "subreddit_id", "created_utc").join(
        replies, "submission_id", "left"))
    totals = posts.groupBy("subreddit_id").agg(
        F.count("*").alias("submissions"), F.sum("n").alias("comments"), F.count_if(F.col("n").isNull()).alias("unanswered"))
    people = commenters(comments, submissions).groupBy("subreddit_id").agg(F.count("*").alias("commenters"))
    waits = posts.withColumn("minutes", (wall_clock_micros("replied") - wall_clock_micros("created_utc")) / 60_000_000)
    medians = group_medians(waits, "subreddit_id", "minutes", "submission_id", "median_first_reply_minutes")
    joined = subreddits.select("subreddit_id", "display_name")
    for part in (totals, people, medians):
        joined = joined.join(part, "subreddit_id", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return joined.select("subreddit_id", "display_name", count("submissions"), count("comments"), count("commenters"),
                         count("unanswered"), "median_first_reply_minutes")
