"""Streaming jobs over small, made-up log files, stopped and restarted midway."""

import os
import time

import pytest
from pyspark.sql import functions as F
from cadenza.schemas import PLAY_LOG
from cadenza.streaming import hourly, ingest

DAY = 86_400_000
BASE = 1_541_030_400_000  # 2018-11-01 00:00:00 UTC
MIN = 60_000


def _row(log_file, user, ts, page="NextSong", artist="A", song="S", item=0, session=1):
    values = dict.fromkeys(PLAY_LOG.fieldNames())
    values.update(log_file=log_file, userId=user, ts=ts, page=page, artist=artist if page == "NextSong" else None,
                  song=song if page == "NextSong" else None, itemInSession=item, sessionId=session,
                  auth="Logged In", level="free", method="PUT", status=200, length=100.0)
    return tuple(values[c] for c in PLAY_LOG.fieldNames())


def _files():
    """Four daily files; day 4 carries a row of day 1 that bridges two sessions,
    day 2 repeats an event exactly, and user '' is logged out."""
    d1, d2, d3, d4 = (f"log_data/2018/11/2018-11-0{i}-events.json" for i in range(1, 5))
    return [
        (d1, [_row(d1, "7", BASE + 10 * MIN), _row(d1, "7", BASE + 30 * MIN),
              _row(d1, "7", BASE + 90 * MIN, page="Home"), _row(d1, "9", BASE + 5 * MIN)]),
        (d2, [_row(d2, "7", BASE + DAY + MIN), _row(d2, "7", BASE + DAY + MIN),
              _row(d2, "", BASE + DAY + 2 * MIN, page="Login"), _row(d2, "9", BASE + DAY + 50 * MIN, song="T")]),
        (d3, [_row(d3, "9", BASE + 2 * DAY + 3 * MIN), _row(d3, "9", BASE + 2 * DAY + 40 * MIN)]),
        (d4, [_row(d4, "7", BASE + 60 * MIN), _row(d4, "7", BASE + 3 * DAY + 7 * MIN)]),
    ]


def _write_files(spark, folder, files, start_index):
    for i, (name, rows) in enumerate(files, start=start_index):
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(rows, PLAY_LOG).coalesce(1).write.parquet(path)
        stamp = time.time() - 1000 + i
        for dirpath, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(dirpath, n), (stamp, stamp))


def _all_rows(spark):
    return spark.createDataFrame([r for _, rows in _files() for r in rows], PLAY_LOG)


@pytest.fixture()
def stream_dirs(tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    return str(src), str(tmp_path / "out"), str(tmp_path / "ckpt")


def _run_in_two_parts(spark, src, start, read):
    files = _files()
    _write_files(spark, src, files[:2], 0)
    start(1).awaitTermination()
    _write_files(spark, src, files[2:], 2)
    start(1).awaitTermination()
    return read()


def test_ingest_restart_neither_loses_nor_doubles(spark, stream_dirs):
    src, out, ckpt = stream_dirs
    got = _run_in_two_parts(spark, src, lambda n: ingest.start_ingest(spark, src + "/*", out, ckpt, n),
                            lambda: ingest.read_fact(spark, out))
    expected = _all_rows(spark).distinct().where(F.col("page") == "NextSong").select(*ingest.FACT_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_hourly_counts_equal_batch_counts(spark, stream_dirs):
    src, out, ckpt = stream_dirs
    got = _run_in_two_parts(spark, src, lambda n: hourly.start_hourly(spark, src + "/*", out, ckpt, n),
                            lambda: hourly.read_hourly(spark, out))
    rows = _all_rows(spark).distinct().where(F.col("page") == "NextSong")
    expected = (rows.groupBy(F.window(F.timestamp_millis("ts"), "1 hour").start.alias("window_start"))
                .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_state_is_dealt_to_the_partitions_asked_for(spark, stream_dirs):
    src, out, ckpt = stream_dirs
    _write_files(spark, src, _files(), 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    ingest.start_ingest(spark, src + "/*", out, ckpt, 4, partitions=3).awaitTermination()
    assert sorted(d for d in os.listdir(f"{ckpt}/state/0") if d.isdigit()) == ["0", "1", "2"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
