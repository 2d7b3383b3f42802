"""Skips, feedback, royalties, the forecast and the anonymous release; log rows are made up for these tests."""

import random
from collections import defaultdict

import pytest

from cadenza.plans import forecast, release
from cadenza.sources.tables import read_input
from tests.test_keyed import _log

HOUR = 3_600_000


def test_forecast_beats_last_week_and_ignores_the_test_week(spark, sf001):
    log = read_input(spark, sf001, "play_log")
    found = {r.hour_start: r for r in forecast.forecast_traffic(log).collect()}
    real = {r.hour: r.plays for r in forecast.hourly_plays(log).collect()}
    end = max(real) + 1
    assert len(found) == 336 and end % 24 == 0 and all(0 <= r.forecast < 1e9 for r in found.values())
    tested = [r for r in sorted(found.values()) if r.plays is not None]
    assert [r.plays for r in tested] == [real[h] for h in range(end - 168, end)]
    naive = sum((real[h] - real[h - 168]) ** 2 for h in range(end - 168, end))
    assert sum((r.plays - r.forecast) ** 2 for r in tested) <= naive
    last = log.agg({"ts": "max"}).first()[0]
    emptied = log.where(f"ts < {(end - 168) * HOUR} OR ts = {last}")
    again = {r.hour_start: r.forecast for r in forecast.forecast_traffic(emptied).collect()}
    assert all(again[r.hour_start] == pytest.approx(r.forecast) for r in tested)


def test_forecast_of_short_and_empty_logs(spark):
    log = _log(spark, [dict(ts=5 * HOUR, log_file="f")])
    found = forecast.forecast_traffic(log).collect()
    assert len(found) == 336 and sum(r.plays or 0 for r in found) == 1
    assert forecast.forecast_traffic(log.limit(0)).count() == 0


def test_release_shows_only_groups_of_k_users(spark, tmp_path):
    rng = random.Random(5)
    states = ["X, CA", "Y, CA", "NY", "TX", None, "Z, "]
    rows = [dict(userId=str(rng.randrange(40)), ts=i * HOUR, gender=rng.choice(["F", "F", "M", None]), location=rng.choice(states),
                 artist="a", song=str(i), log_file="f") for i in range(90)]
    state = {None: None, "X, CA": "CA", "Y, CA": "CA", "Z, ": ""}

    def groups(found):
        users = defaultdict(set)
        for user, gender, where, _ in found:
            users[gender, where].add(user)
        return users

    for k in (2, 6, 12, 41):
        want = [(r["userId"], r["gender"], state.get(r["location"], r["location"]), r["song"]) for r in rows]
        size = groups(want)
        want = [(u, g, s if len(size[g, s]) >= k else None, n) for u, g, s, n in want]
        size = groups(want)
        want = [(u, g if s is not None or len(size[g, s]) >= k else None, s, n) for u, g, s, n in want]
        size = groups(want)
        want = [r for r in want if r[1:3] != (None, None) or len(size[None, None]) >= k]
        found = release.anonymous_plays(_log(spark, rows), b"made up", k).collect()
        assert sorted(((r.gender, r.state, r.song) for r in found), key=repr) == sorted((r[1:] for r in want), key=repr)
    _log(spark, rows).write.parquet(f"{tmp_path}/in/play_log.parquet")
    first, second = (release.anonymous_listening_release(spark, f"{tmp_path}/in", f"{tmp_path}/{s}", s.encode(), 1) for s in ("one", "two"))
    names = [{r.song: r.listener for r in f.collect()} for f in (first, second)]
    users = {r["song"]: r["userId"] for r in rows}
    assert len(set(names[0].values())) == len({(users[s], n) for s, n in names[0].items()}) == len(set(users.values()))
    assert not set(names[0].values()) & set(names[1].values())
