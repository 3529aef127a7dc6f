import pytest

from tessera.plans import forum as FO
from tessera.plans import hotspots as H
from tests.compare import data_dir, rows_of

JOBS = [H.cell_counts, H.zone_hot_cell_counts, FO.daily_activity, FO.subreddit_daily_activity]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_results_do_not_depend_on_zone_or_ansi_mode(spark, data_root, job):
    d = data_dir("odd")
    base = rows_of(job(spark, d).collect())
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        other = rows_of(job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    assert other == base
