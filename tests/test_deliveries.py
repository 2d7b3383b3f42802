import json

import pytest
from pyspark.sql import functions as F

from cadenza.operators.quality import NullConstraintError
from cadenza.plans import deliveries, warehouse
from cadenza.schemas import EVENT_COLUMNS, STAGING_EVENTS
from cadenza.sources.tables import read_input
from tests.oracle import assert_matches_sql, rows_of


def _lines(spark, lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


def _staged(spark, path):
    return spark.read.schema(STAGING_EVENTS).parquet(f"{path}/staging_events")


def test_staged_events_equal_the_log(spark, sf001, tmp_path):
    log = read_input(spark, sf001, "play_log")
    found = deliveries.stage_events(log.select(F.to_json(F.struct(*EVENT_COLUMNS)).alias("line")), str(tmp_path))
    assert found.dtypes == warehouse.staging_events(log).dtypes
    assert_matches_sql(found, sf001, "SELECT * EXCLUDE (log_file) FROM play_log")


def test_keys_match_by_path(spark, tmp_path):
    event = {"zzz": [1], "song": "", "artist": '"é" ', "Artist": "other", "ts": 9007199254740993, "sessionId": 12.0, "status": None,
             "registration": 1540344794796.0, "length": 0.1, "userId": 7}
    row = deliveries.stage_events(_lines(spark, [json.dumps(event), "{}"]), str(tmp_path)).orderBy(F.desc("ts")).collect()
    assert (row[0].artist, row[0].song, row[0].ts, row[0].sessionId, row[0].status) == ('"é" ', "", 9007199254740993, 12.0, None)
    assert (int(row[0].registration), row[0].length, row[0].userId) == (1540344794796, 0.1, "7")
    assert set(row[1]) == {None}
    swapped = [p.replace("'artist'", "'song'") for p in deliveries.EVENT_PATHS]
    assert deliveries.events_by_path(_lines(spark, [json.dumps(event)]), swapped).first().artist == ""
    with pytest.raises(ValueError):
        deliveries.events_by_path(_lines(spark, []), swapped[1:])


@pytest.mark.parametrize("bad", [
    '{"status": 1.5}', '{"status": "200"}', '{"status": 3000000000}', '{"ts": true}', '{"sessionId": 9007199254740993}',
    '{"length": "long"}', '{"registration": 0.5}', '{"artist": {"name": "x"}}', '{"ts": 1} {"ts": 2}', "[1]", "", "{", None])
def test_one_value_that_does_not_fit_leaves_nothing_staged(spark, tmp_path, bad):
    good = [json.dumps({"ts": i}) for i in range(50)]
    deliveries.stage_events(_lines(spark, good), str(tmp_path))
    with pytest.raises(Exception, match="does not fit|not one JSON object"):
        deliveries.stage_events(_lines(spark, [*good, bad]).repartition(4), str(tmp_path))
    assert _staged(spark, tmp_path).count() == 0


def test_appended_deliveries_make_the_whole_star(spark, sf001, tmp_path):
    found = deliveries.warehouse_monthly_append(spark, sf001, str(tmp_path))
    assert_matches_sql(found, sf001, deliveries.WAREHOUSE_MONTHLY_APPEND_SQL)
    facts = spark.read.parquet(f"{tmp_path}/songplays")
    plain = warehouse.warehouse_songplays(spark, sf001)
    assert rows_of(map(tuple, facts.drop("songplay_id").collect())) == rows_of(map(tuple, plain.drop("songplay_id").collect()))
    assert sorted(r[0] for r in facts.select("songplay_id").collect()) == list(range(plain.count()))


def test_a_refused_delivery_leaves_earlier_ones(spark, sf0001, tmp_path):
    log, catalog = read_input(spark, sf0001, "play_log"), read_input(spark, sf0001, "song_catalog")
    december = F.col("log_file").startswith("log_data/2018/12/")
    broken = log.withColumn("location", F.when(december, None).otherwise(F.col("location")))
    with pytest.raises(NullConstraintError, match="2018/12"):
        deliveries.append_deliveries(spark, broken, catalog, str(tmp_path))
    november = log.where("page = 'NextSong' AND log_file LIKE 'log_data/2018/11/%'")
    assert spark.read.parquet(f"{tmp_path}/songplays").where("song_id IS NULL OR song_id IS NOT NULL").select(
        "start_time").distinct().count() == november.select(F.floor(F.col("ts") / 1000)).distinct().count()
    # A new run starts over.
    assert deliveries.append_deliveries(spark, log, catalog, str(tmp_path)).first().first_songplay_id == 0
