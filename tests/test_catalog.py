import os

import pytest

from cadenza.plans import catalog as C
from tests.oracle import assert_matches_sql

CASES = [
    (C.catalog_drop_ingest, C.CATALOG_DROP_INGEST_SQL),
    (C.songs_upsert_last, C.SONGS_UPSERT_LAST_SQL),
    (C.songs_insert_ignore, C.SONGS_INSERT_IGNORE_SQL),
    (C.drop_first_records, C.DROP_FIRST_RECORDS_SQL),
    (C.users_level_upsert, C.USERS_LEVEL_UPSERT_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, folder, build, sql):
    path = os.path.join(data_root, folder)
    assert_matches_sql(build(spark, path), path, sql)


def test_line_rules(spark):
    from cadenza.schemas import TEXT_LINES
    # Made-up delivery lines, several deliberately broken.
    good = '{"song_id": "S1", "title": "T", "artist_id": "A", "artist_name": "N", "duration": 1.5, "x": 1}'
    lines = [
        ("f.json", 1, good),
        ("f.json", 2, ""),
        ("g.json", 1, '{"song_id": "S2", "title": "T"'),                       # truncated
        ("g.json", 2, good + good),                                             # two objects on a line
        ("h.json", 1, '{"Song_id": "S3", "title": "T", "artist_id": "A", "artist_name": "N", "duration": 1}'),
        ("h.json", 2, '{"song_id": null, "title": "T", "artist_id": "A", "artist_name": "N", "duration": 1}'),
        ("i.json", 1, '{"song_id": "S4", "title": "T", "artist_id": "A", "artist_name": "N", "duration": "1.5"}'),
        ("i.json", 2, '{"song_id": "S5", "title": "T", "artist_id": "A", "artist_name": "N", "duration": 2,'
                      ' "year": 1999.5}'),
        ("i.json", 3, '[1, 2]'),
    ]
    df = spark.createDataFrame(lines, TEXT_LINES)
    got = {(r.file_path, r.line_no): (r.status, r.reason, r.song_id)
           for r in C.ingest_report(C.classify(df)).collect()}
    assert got == {
        ("f.json", 1): ("accepted", None, "S1"),
        ("g.json", 1): ("rejected", "malformed", None),
        ("g.json", 2): ("rejected", "malformed", None),
        ("h.json", 1): ("rejected", "missing_field", None),
        ("h.json", 2): ("rejected", "missing_field", None),
        ("i.json", 1): ("rejected", "bad_type", None),
        ("i.json", 2): ("rejected", "bad_type", None),
        ("i.json", 3): ("rejected", "malformed", None),
    }


def test_upserts_are_idempotent(spark, sf001):
    from cadenza.plans import keyed
    from cadenza.sources.tables import read_input
    target = keyed.songs(read_input(spark, sf001, "song_catalog"))
    batch = C._batch(spark, sf001)
    once = C.apply_upsert_last(target, batch)
    twice = C.apply_upsert_last(once, batch)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    once_i = C.apply_insert_ignore(target, batch)
    twice_i = C.apply_insert_ignore(once_i, batch)
    assert sorted(map(tuple, once_i.collect())) == sorted(map(tuple, twice_i.collect()))


def test_ingest_writes_quarantine_and_songs(spark, sf001, tmp_path):
    report = C.catalog_drop_ingest(spark, sf001, str(tmp_path))
    rejected = report.where("status = 'rejected'").count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == rejected
    songs = C.current_songs(spark, str(tmp_path))
    assert sorted(map(tuple, songs.collect()), key=repr) == \
        sorted(map(tuple, C.songs_upsert_last(spark, sf001).collect()), key=repr)
    # A second run merges into the first snapshot; the same delivery changes nothing.
    C.catalog_drop_ingest(spark, sf001, str(tmp_path))
    assert C.latest_songs_version(spark, str(tmp_path)) == 2
    again = C.current_songs(spark, str(tmp_path))
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, songs.collect()), key=repr)
