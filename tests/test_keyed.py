import pytest
from pyspark.sql import Row

from cadenza.plans import keyed
from tests.oracle import assert_matches_sql

CASES = [
    (keyed.keyed_songs, keyed.KEYED_SONGS_SQL),
    (keyed.keyed_artists, keyed.KEYED_ARTISTS_SQL),
    (keyed.keyed_time, keyed.KEYED_TIME_SQL),
    (keyed.keyed_users, keyed.KEYED_USERS_SQL),
    (keyed.popular_songs, keyed.POPULAR_SONGS_SQL),
    (keyed.popular_songs_by_gender, keyed.POPULAR_SONGS_BY_GENDER_SQL),
    (keyed.traffic_by_day, keyed.TRAFFIC_BY_DAY_SQL),
    (keyed.preview_rows, keyed.PREVIEW_ROWS_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, build, sql):
    assert_matches_sql(build(spark, sf001), sf001, sql)


def test_songplays_one_row_per_play_numbered_from_one(spark, sf001):
    from cadenza.operators.filters import plays
    from cadenza.sources.tables import read_input
    fact = keyed.keyed_songplays(spark, sf001)
    n = plays(read_input(spark, sf001, "play_log")).count()
    ids = sorted(r[0] for r in fact.select("songtable_id").collect())
    assert ids == list(range(1, n + 1))
    assert fact.columns == keyed.SONGPLAY_COLUMNS


def _catalog(spark, rows):
    from cadenza.schemas import SONG_CATALOG
    return spark.createDataFrame(rows, SONG_CATALOG)


def test_first_record_wins_and_null_stays(spark):
    cat = _catalog(spark, [
        ("song_data/A/b.json", 0, 1, "AR1", None, None, "", "Name", "SO1", "T", 100.0, 0),
        ("song_data/A/a.json", 0, 1, "AR1", 1.0, 2.0, "Here", "NAME", "SO1", "T2", 101.0, 1999),
    ])
    s = keyed.songs(cat).collect()
    assert s == [Row(song_id="SO1", title="T2", artist_id="AR1", year=1999, duration=101.0)]
    cat2 = _catalog(spark, [
        ("a.json", 0, 1, "AR1", None, None, "", "Name", "SO1", "T", 100.0, 0),
        ("b.json", 0, 1, "AR1", 1.0, 2.0, "Here", "NAME", "SO2", "T2", 101.0, 1999),
    ])
    a = keyed.artists(cat2).collect()
    assert a == [Row(artist_id="AR1", artist_name="Name", artist_location="",
                     artist_longitude=None, artist_latitude=None)]


def _log(spark, rows):
    """Made-up log rows: defaults for a logged-in play, overridden per row."""
    from cadenza.schemas import PLAY_LOG
    full = []
    for r in rows:
        base = dict.fromkeys(PLAY_LOG.fieldNames())
        base.update(page="NextSong", auth="Logged In", itemInSession=0, method="PUT", status=200, sessionId=1)
        base.update(r)
        full.append(tuple(base[c] for c in PLAY_LOG.fieldNames()))
    return spark.createDataFrame(full, PLAY_LOG)


def test_user_keeps_first_name_and_last_level(spark):
    log = _log(spark, [
        dict(userId="7", ts=2, firstName="Ann", lastName="B", gender="F", level="free", log_file="f"),
        dict(userId="7", ts=1, firstName=" Ann", lastName="A", gender="F", level="free", log_file="f"),
        dict(userId="7", ts=3, firstName="Ann", lastName="C", gender="F", level="paid", log_file="f"),
        dict(userId="7", ts=4, firstName="Ann", lastName="C", gender="F", level="free", page="nextsong",
             log_file="f"),
    ])
    assert keyed.users(log).collect() == [Row(userId=7, firstName=" Ann", lastName="A", gender="F", level="paid")]


def test_empty_user_id_on_a_play_fails(spark):
    log = _log(spark, [dict(userId="", ts=1, level="free", log_file="f")])
    with pytest.raises(Exception, match="userId is not a number"):
        keyed.users(log).collect()


def test_duration_must_match_exactly_and_same_ms_gives_one_time_row(spark):
    cat = _catalog(spark, [("a.json", 0, 1, "AR1", None, None, "", "Band", "SO2", "Song", 200.0, 0),
                           ("b.json", 0, 1, "AR1", None, None, "", "Band", "SO1", "Song", 200.0, 0)])
    log = _log(spark, [
        dict(userId="1", ts=10, artist="Band", song="Song", length=200.0, level="free", log_file="f"),
        dict(userId="1", ts=10, artist="Band", song="Song", length=200.00001, level="free", log_file="f"),
        dict(userId="1", ts=11, artist="band", song="Song", length=200.0, level="free", log_file="f"),
    ])
    fact = keyed.songplays(log, keyed.songs(cat), keyed.artists(cat)).orderBy("timestamp", "song_id").collect()
    # Spark sorts NULL first: (10, NULL), (10, 'SO1'), (11, NULL).
    assert [r.song_id for r in fact] == [None, "SO1", None]
    assert sorted(r.songtable_id for r in fact) == [1, 2, 3]
    assert keyed.time_dim(log).count() == 2


def test_star_load_rerun_gives_same_tables(spark, sf0001, tmp_path):
    out = str(tmp_path / "star")
    first = {r.table_name: r.row_count for r in keyed.load_star(spark, sf0001, out).collect()}
    second = {r.table_name: r.row_count for r in keyed.load_star(spark, sf0001, out).collect()}
    assert first == second
    assert set(first) == {"songs", "artists", "time", "users", "songplays"}
