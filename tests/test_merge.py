"""Keyed merge rules on small made-up rows."""

import pytest

from cadenza.operators.merge import first_per_key, insert_ignore, last_per_key, upsert_columns, upsert_rows


@pytest.fixture()
def target(spark):
    return spark.createDataFrame([("k1", "a", 1), ("k2", "b", 2)], "k string, v string, n int")


@pytest.fixture()
def batch(spark):
    return spark.createDataFrame([("k2", "x", None, "f1", 2), ("k3", "y", 3, "f1", 1), ("k3", "z", 4, "f2", 0),
                                  ("k2", "w", 9, "f0", 5)],
                                 "k string, v string, n int, file string, line int")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_first_and_last_per_key_keep_nulls(batch):
    assert _rows(first_per_key(batch, ["k"], ["file", "line"], ["v", "n"])) == [("k2", "w", 9), ("k3", "y", 3)]
    assert _rows(last_per_key(batch, ["k"], ["file", "line"], ["v", "n"])) == [("k2", "x", None), ("k3", "z", 4)]


def test_insert_ignore_keeps_stored_rows_and_is_idempotent(target, batch):
    once = insert_ignore(target, batch, ["k"], ["file", "line"])
    assert _rows(once) == [("k1", "a", 1), ("k2", "b", 2), ("k3", "y", 3)]
    assert _rows(insert_ignore(once, batch, ["k"], ["file", "line"])) == _rows(once)


def test_upsert_rows_last_batch_row_wins_whole(target, batch):
    once = upsert_rows(target, batch, ["k"], ["file", "line"])
    assert _rows(once) == [("k1", "a", 1), ("k2", "x", None), ("k3", "z", 4)]
    assert _rows(upsert_rows(once, batch, ["k"], ["file", "line"])) == _rows(once)


def test_upsert_columns_updates_only_listed_columns(spark):
    stored = spark.createDataFrame([(1, "Ann", "free")], "id int, name string, level string")
    batch = spark.createDataFrame([(1, "Anne", "paid", 5), (2, "Bo", "free", 1), (2, "Bob", "paid", 3)],
                                  "id int, name string, level string, ts int")
    merged = upsert_columns(stored, batch, ["id"], ["ts"], ["level"])
    assert _rows(merged) == [(1, "Ann", "paid"), (2, "Bo", "paid")]
    assert _rows(upsert_columns(merged, batch, ["id"], ["ts"], ["level"])) == _rows(merged)
