import pytest

from tessera.sources.forum_csv import COMMENTS, FORUM_SCHEMAS, load_forum_tables, load_typed_csv, write_typed_csv
from tessera.sources.tables import read_table
from tests.compare import data_dir


def test_csv_round_trip_is_exact(spark, data_root, tmp_path):
    d = data_dir("odd")
    paths = {}
    for name, schema in FORUM_SCHEMAS.items():
        write_typed_csv(read_table(spark, d, name).select(*schema.fieldNames()), str(tmp_path / name))
        paths[name] = str(tmp_path / name)
    loaded = load_forum_tables(spark, paths)
    for name in FORUM_SCHEMAS:
        orig = read_table(spark, d, name)
        assert loaded[name].exceptAll(orig).count() == 0
        assert orig.exceptAll(loaded[name]).count() == 0


def test_null_and_empty_text_stay_apart(spark, tmp_path):
    path = tmp_path / "c.csv"
    # made-up comment rows for the test
    path.write_text('comment_id,submission_id,author_id,body,score,created_utc\n'
                    '1,2,3,,0,2024-01-01 00:00:00\n'
                    '2,2,3,"",0,2024-01-01 00:00:00.5\n'
                    '3,2,3,"a, ""quoted""\r\nline",,\n')
    rows = {r.comment_id: r for r in load_typed_csv(spark, str(path), COMMENTS).collect()}
    assert rows[1].body is None and rows[2].body == ""
    assert rows[3].body == 'a, "quoted"\r\nline' and rows[3].score is None
    assert rows[2].created_utc.microsecond == 500000


def test_bad_value_fails_the_load(spark, tmp_path):
    path = tmp_path / "bad.csv"
    path.write_text("comment_id,submission_id,author_id,body,score,created_utc\n1,2,3,x,notanumber,\n")
    with pytest.raises(Exception):
        load_typed_csv(spark, str(path), COMMENTS).collect()
