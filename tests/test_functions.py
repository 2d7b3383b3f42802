"""Calendar and text expressions at known boundary dates and values."""

from pyspark.sql import functions as F

from cadenza.functions import time as T
from cadenza.functions.text import normalize_key, state_of_location


def _one(spark, ms, *cols):
    return spark.createDataFrame([(ms,)], "ts long").select(*cols).first()


def test_iso_week_and_year_at_year_edges(spark):
    mon = 1546257600000   # 2018-12-31 12:00:00 UTC, Monday
    sun = 1609675199999   # 2021-01-03 11:59:59.999 UTC, Sunday
    r = _one(spark, mon, T.iso_week("ts"), T.iso_week_year("ts"), T.year_of("ts"))
    assert tuple(r) == (1, 2019, 2018)
    r = _one(spark, sun, T.iso_week("ts"), T.iso_week_year("ts"), T.year_of("ts"))
    assert tuple(r) == (53, 2020, 2021)


def test_three_weekday_forms(spark):
    thu = 1541030400000   # 2018-11-01 00:00:00 UTC, Thursday
    r = _one(spark, thu, T.weekday_name("ts"), T.weekday_sunday_zero_text("ts"), T.weekday_sunday_one("ts"))
    assert tuple(r) == ("Thursday", "4", 5)


def test_time_of_day_and_iso_text(spark):
    ms = 1541105830796    # 2018-11-01 20:57:10.796 UTC
    r = _one(spark, ms, T.utc_hour("ts"), T.utc_minute("ts"), T.utc_second("ts"), T.iso_instant_text("ts"),
             T.date_text("ts"), T.month_text("ts"))
    assert tuple(r) == (20, 57, 10, "2018-11-01T20:57:10.796000", "2018-11-01", "2018-11")
    whole = _one(spark, 1541105830000, T.iso_instant_text("ts"))[0]
    assert whole == "2018-11-01T20:57:10"


def test_whole_second_truncates_and_dates_come_from_paths(spark):
    r = _one(spark, 1541105830999, F.unix_timestamp(T.epoch_ms_to_whole_second("ts")).alias("s"),
             T.date_in_path(F.lit("log_data/2018/11/2018-11-03-events-p001-s02.json")).alias("d"))
    assert r.s == 1541105830 and str(r.d) == "2018-11-03"


def test_text_rules(spark):
    df = spark.createDataFrame([(" Town-City ,  ST ",), ("NoComma ",)], "loc string")
    assert [r[0] for r in df.select(state_of_location("loc")).collect()] == ["ST", "NoComma"]
    df = spark.createDataFrame([("ÉTÉ  \t de  Straße ",)], "t string")
    assert df.select(normalize_key("t")).first()[0] == "été de strasse"
