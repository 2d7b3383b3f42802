import pytest

from cadenza.operators.quality import NullConstraintError
from cadenza.plans import warehouse
from tests.oracle import assert_matches_sql, duck

CASES = [
    (warehouse.warehouse_songs, warehouse.WAREHOUSE_SONGS_SQL),
    (warehouse.warehouse_artists, warehouse.WAREHOUSE_ARTISTS_SQL),
    (warehouse.warehouse_users, warehouse.WAREHOUSE_USERS_SQL),
    (warehouse.warehouse_time, warehouse.WAREHOUSE_TIME_SQL),
    (warehouse.star_key_audit, warehouse.STAR_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, build, sql):
    assert_matches_sql(build(spark, sf001), sf001, sql)


def test_songplays_multiply_by_matches_and_number_from_zero(spark, sf001):
    fact = warehouse.warehouse_songplays(spark, sf001)
    rows = fact.collect()
    expected = duck(sf001).execute("""
        SELECT count(*), count(s.song_id) FROM play_log p LEFT JOIN song_catalog s
          ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
        WHERE p.page = 'NextSong'""").fetchall()[0]
    assert (len(rows), sum(r.song_id is not None for r in rows)) == expected
    assert sorted(r.songplay_id for r in rows) == list(range(len(rows)))
    assert fact.columns == warehouse.SONGPLAY_COLUMNS


def test_null_required_column_on_a_play_refuses_the_fact(spark):
    from tests.test_keyed import _log
    log = _log(spark, [dict(userId="1", ts=1000, level="free", location=None, userAgent="x", log_file="f")])
    empty_songs = warehouse.staging_songs(spark.createDataFrame([], warehouse.STAGING_SONGS))
    with pytest.raises(NullConstraintError):
        warehouse.songplays(warehouse.staging_events(log), empty_songs)


def test_week_one_of_next_year_keeps_calendar_year(spark):
    from tests.test_keyed import _log
    ts = 1546257600000  # 2018-12-31 12:00:00 UTC, a Monday
    log = _log(spark, [dict(userId="1", ts=ts, level="free", log_file="f")])
    row = warehouse.time_dim(warehouse.staging_events(log)).first()
    assert (row.week, row.year, row.month, row.day, row.weekday, row.hour) == (1, 2018, 12, 31, "1", 12)
