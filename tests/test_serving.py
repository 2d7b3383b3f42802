import csv

import pytest
from pyspark.sql import functions as F

from cadenza.plans import serving
from cadenza.schemas import CSV_EVENT_FIELDS, EXTRACT_FIELDS
from tests.oracle import assert_matches_sql, duck

CASES = [
    (serving.serving_by_session, serving.SERVING_BY_SESSION_SQL),
    (serving.serving_by_user_session, serving.SERVING_BY_USER_SESSION_SQL),
    (serving.serving_by_title, serving.SERVING_BY_TITLE_SQL),
    (serving.song_at_session_item, serving.SONG_AT_SESSION_ITEM_SQL),
    (serving.user_session_playlist, serving.USER_SESSION_PLAYLIST_SQL),
    (serving.song_listeners, serving.SONG_LISTENERS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, build, sql):
    assert_matches_sql(build(spark, sf001), sf001, sql)


def _python_extract(input_dir):
    """The extract computed line by line with Python's csv module."""
    lines = duck(input_dir).execute(
        "SELECT line FROM activity_csv_lines WHERE line_no > 1").fetchall()
    out = []
    for (line,) in lines:
        rec = dict(zip(CSV_EVENT_FIELDS, next(csv.reader([line]))))
        if rec["artist"] != "":
            out.append(tuple(rec[f] for f in EXTRACT_FIELDS))
    return sorted(out)


def test_extract_equals_python_csv_parse(spark, sf001, tmp_path):
    got = sorted(tuple(r) for r in serving.serving_extract(spark, sf001, str(tmp_path)).collect())
    assert got == _python_extract(sf001)


def test_round_trip_keeps_every_character(spark, sf001, tmp_path):
    got = sorted(tuple(r) for r in serving.extract_csv_round_trip(spark, sf001, str(tmp_path)).collect())
    assert got == _python_extract(sf001)


def test_round_trip_of_awkward_text(spark, tmp_path):
    from cadenza.schemas import EXTRACT
    from cadenza.sources.csv_text import read_quoted_csv, write_quoted_csv
    # Made-up values: commas, doubled quotes, edge spaces, mis-encoded letters, empty text.
    rows = [(" lead", 'say "hi"', "", "0", "trail ", "1.5", "free", "Town, ST", "7", "CafÃ©, ""x""", "12"),
            ("a", "b", "c", "d", "e", "f", "g", "h", "i", "j", "")]
    df = spark.createDataFrame(rows, EXTRACT)
    write_quoted_csv(df, str(tmp_path / "x"))
    back = sorted(tuple(r) for r in read_quoted_csv(spark, str(tmp_path / "x"), EXTRACT).collect())
    assert back == sorted(rows)
    text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / "x").glob("part-*"))
    assert text.splitlines()[0].startswith('"artist","firstName"')


def test_later_line_wins_and_bad_number_fails(spark):
    from cadenza.schemas import TEXT_LINES
    header = ",".join(CSV_EVENT_FIELDS)

    def line(artist, item, length, session="5", user="9", first="Ann"):
        vals = dict.fromkeys(CSV_EVENT_FIELDS, "")
        vals.update(artist=artist, itemInSession=item, length=length, sessionId=session, userId=user,
                    firstName=first, song="S", page="NextSong")
        return ",".join(vals[f] for f in CSV_EVENT_FIELDS)

    lines = spark.createDataFrame([("a.csv", 1, header), ("a.csv", 2, line("Old", "0", "1.0")),
                                   ("b.csv", 1, header), ("b.csv", 2, line("New", "0", "2.0")),
                                   ("b.csv", 3, line("", "1", "3.0"))], TEXT_LINES)
    ext = serving.extract_with_order(lines)
    assert [(r.artist_name, r.length) for r in serving.by_session(ext).collect()] == [("New", 2.0)]
    bad = spark.createDataFrame([("a.csv", 1, header), ("a.csv", 2, line("X", "zero", "1.0"))], TEXT_LINES)
    with pytest.raises(Exception, match="itemInSession is not a number"):
        serving.by_session(serving.extract_with_order(bad)).collect()


def test_bucketed_store_reads_one_bucket_for_one_session(spark, sf001, tmp_path):
    spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
    table = serving.clustered_session_store(spark, sf001, str(tmp_path), buckets=8, table="by_session_test")
    expected = serving.by_session(serving.extract_with_order(
        __import__("cadenza.sources.tables", fromlist=["read_input"]).read_input(spark, sf001, "activity_csv_lines")))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, expected.collect()))
    sid = table.first().session_id
    lookup = table.where(f"session_id = {sid}")
    plan = lookup._jdf.queryExecution().executedPlan().toString()
    assert "SelectedBucketsCount: 1 out of 8" in plan
    items = [r.itemInSession for r in lookup.collect()]
    assert items == sorted(items)
    # Every session lies in one file, also when no small partitions are merged.
    files = table.select("session_id", F.input_file_name().alias("f")).distinct()
    assert files.count() == table.select("session_id").distinct().count()


def test_tables_load_counts(spark, sf0001, tmp_path):
    counts = {r.table_name: r.row_count for r in serving.load_tables(spark, sf0001, str(tmp_path)).collect()}
    assert set(counts) == {"extract", "song_info_by_session", "song_info_by_id", "song_info_by_title"}
    assert counts["extract"] >= counts["song_info_by_session"]


def test_bucketed_store_never_replaces_a_managed_table(spark, sf0001, tmp_path):
    import uuid
    db = f"serve_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'db'}'")
    spark.range(2).write.saveAsTable(f"{db}.taken")
    with pytest.raises(ValueError, match="not an external table"):
        serving.clustered_session_store(spark, sf0001, str(tmp_path / "out"), table=f"{db}.taken")
    assert spark.table(f"{db}.taken").count() == 2
