import random
from collections import Counter
from datetime import date, timedelta

from cadenza.plans import listening
from tests.oracle import assert_matches_sql
from tests.test_keyed import _log

DAY = 86_400_000


def test_reports_match_expected_sql(spark, sf001):
    assert_matches_sql(listening.peak_concurrent_streams(spark, sf001), sf001, listening.PEAK_CONCURRENT_STREAMS_SQL)
    assert_matches_sql(listening.listening_streaks(spark, sf001), sf001, listening.LISTENING_STREAKS_SQL)
    assert_matches_sql(listening.songs_missing_from_catalog(spark, sf001), sf001, listening.SONGS_MISSING_FROM_CATALOG_SQL)


def test_peaks_equal_a_count_of_every_second(spark):
    rng = random.Random(1)
    start = 17_900 * DAY
    rows = [dict(userId=str(i), ts=start + rng.randrange(0, 2 * DAY, 1000), length=rng.choice([0.5, 1.0, 40.9, 7200.0]), log_file="f")
            for i in range(200)]
    # Over midnight, over two whole days without another event, back to back, and without a usable length.
    rows += [dict(ts=start + 2 * DAY - 5000, length=3.0 * 86400, log_file="f"), dict(ts=start + 6 * DAY, length=10.0, log_file="f"),
             dict(ts=start + 6 * DAY + 10_000, length=10.0, log_file="f"), dict(ts=start + 9 * DAY, length=float("nan"), log_file="f"),
             dict(ts=start + 9 * DAY, length=None, log_file="f"), dict(ts=start + 9 * DAY, length=float("inf"), log_file="f")]
    running = Counter()
    for row in rows:
        if row["length"] and 1 <= row["length"] < 1e9:
            running.update(range(row["ts"], row["ts"] + int(row["length"]) * 1000, 1000))
    want = {}
    for at, n in sorted(running.items()):
        day = date(1970, 1, 1) + timedelta(at // DAY)
        if n > want.get(day, (0, 0))[0]:
            want[day] = (n, at)
    # A repeated row counts once.
    found = listening.concurrent_streams(_log(spark, [*rows, rows[0]])).collect()
    assert {r.stream_date: (r.peak_streams, r.peak_ts) for r in found} == want and len(want) == 6


def test_longest_streaks_equal_a_walk_over_the_days(spark):
    rng = random.Random(2)
    # Days around the end of February and of the year.
    days = {str(u): sorted({rng.choice((17_580, 17_890)) + rng.randrange(20) for _ in range(12)}) for u in range(30)}
    rows = [dict(userId=u, ts=d * DAY + rng.choice([0, DAY - 1]), log_file="f") for u, ds in days.items() for d in ds for _ in range(2)]
    rows += [dict(userId="", ts=0, log_file="f"), dict(userId=None, ts=0, log_file="f")]
    want = {}
    for user, mine in days.items():
        for first in mine:
            length = next(n for n in range(1, 99) if first + n not in mine)
            if length > want.get(user, (0, 0))[0]:
                want[user] = (length, first)
    found = listening.longest_streaks(_log(spark, rows)).collect()
    assert {r.user_id: (r.streak_days, (r.streak_start - date(1970, 1, 1)).days) for r in found} == want
    assert all((r.streak_end - r.streak_start).days == r.streak_days - 1 for r in found)


def test_songs_come_most_played_first(spark, sf0001):
    rows = listening.songs_missing_from_catalog(spark, sf0001).collect()
    assert rows == sorted(rows, key=lambda r: (-r.plays, r.artist.encode(), r.song.encode()))
