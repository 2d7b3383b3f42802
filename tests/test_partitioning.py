"""Results do not depend on how the input is partitioned."""

import pytest

from cadenza.plans import keyed, serving
from cadenza.sources.tables import read_input


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_serving_tables_ignore_partitioning(spark, sf0001):
    lines = read_input(spark, sf0001, "activity_csv_lines")
    a = serving.by_session(serving.extract_with_order(lines.repartition(1)))
    b = serving.by_session(serving.extract_with_order(lines.repartition(11)))
    assert _rows(a) == _rows(b)


def test_dense_ids_are_gap_free_for_any_partitioning(spark, sf0001):
    log = read_input(spark, sf0001, "play_log")
    cat = read_input(spark, sf0001, "song_catalog")
    for parts in (1, 7):
        fact = keyed.songplays(log.repartition(parts), keyed.songs(cat), keyed.artists(cat))
        ids = sorted(r[0] for r in fact.select("songtable_id").collect())
        assert ids == list(range(1, len(ids) + 1))
