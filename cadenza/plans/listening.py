"""How people listen over time: concurrent streams, daily streaks, and songs the catalogue lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions import time as T
from cadenza.functions.text import user_present
from cadenza.operators.filters import distinct_rows, plays
from cadenza.operators.keys import stage
from cadenza.plans import keyed
from cadenza.sources.tables import read_input


def concurrent_streams(log: DataFrame) -> DataFrame:
    """Per UTC date, the largest number of plays streaming at one millisecond, and the first such millisecond.

    A sweep over all starts (+1) and ends (-1).  Equal instants are summed before the
    shuffle.  The running count is taken hour by hour; what is still streaming when an
    hour begins comes from one row per earlier hour.  Exact repeats count once, and
    plays shorter than a second do not stream.
    """
    seconds = F.floor("length")
    streams = distinct_rows(plays(log), "ts", "length").where(
        (F.col("length") >= 1) & (F.col("length") < F.lit(float("inf"))) & ~F.isnan("length"))
    changes = streams.select(F.explode(F.array(
        F.struct(F.col("ts").alias("at"), F.lit(1).cast("bigint").alias("change")),
        F.struct((F.col("ts") + seconds * T.MS_PER_SECOND).alias("at"), F.lit(-1).cast("bigint").alias("change")))).alias("e"))
    changes = stage(changes.groupBy("e.at").agg(F.sum("e.change").alias("change")), "stream-changes")

    hour = F.floor(F.col("at") / T.MS_PER_HOUR)

    def by_hour(rows: DataFrame) -> DataFrame:
        """One row per hour with a change: what streams when it begins and ends, and the next such hour."""
        # A window without partitioning over one row per hour.
        order = Window.orderBy("hour")
        total = F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))
        return rows.groupBy(hour.alias("hour")).agg(F.sum("change").alias("change")).select(
            "hour", (total - F.col("change")).alias("before"), total.alias("after"), F.lead("hour").over(order).alias("next"))

    # Streams that run on past midnight count from the first millisecond of the day.
    day = F.floor(F.col("hour") / 24)
    last = F.floor(F.col("next") / 24)
    midnights = by_hour(changes).where((F.col("after") > 0) & (last > day)).select(
        F.explode(F.transform(F.sequence(day + 1, last), lambda d: d * T.MS_PER_DAY)).alias("at"),
        F.lit(0).cast("bigint").alias("change"))
    points = stage(changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")), "stream-points")
    inside = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = points.withColumn("hour", hour).join(by_hour(points).select("hour", "before"), "hour").select(
        "at", (F.col("before") + F.sum("change").over(inside)).alias("streams"))
    peak = F.max(F.struct("streams", (-F.col("at")).alias("back"))).alias("peak")
    return running.where("streams > 0").groupBy(T.utc_date("at").alias("stream_date")).agg(peak).select(
        "stream_date", F.col("peak.streams").alias("peak_streams"), (-F.col("peak.back")).alias("peak_ts"))


def longest_streaks(log: DataFrame) -> DataFrame:
    """Per user, the longest run of consecutive UTC days with a play; the earliest of equally long ones.

    Plays come down to one row per user and day before anything is ordered, so even
    the busiest account has no more rows than the log has days.
    """
    days = plays(log).where(user_present("userId")).select("userId", T.utc_date("ts").alias("day")).distinct()
    place = F.row_number().over(Window.partitionBy("userId").orderBy("day"))
    # Within a run of days, the day less its place stays the same.
    runs = days.withColumn("run", F.date_sub("day", place)).groupBy("userId", "run").agg(
        F.count(F.lit(1)).cast("int").alias("streak_days"), F.min("day").alias("streak_start"), F.max("day").alias("streak_end"))
    best = F.max_by(F.struct("streak_days", "streak_start", "streak_end"),
                    F.struct("streak_days", (-F.unix_date("streak_start")).alias("back"))).alias("best")
    return runs.groupBy(F.col("userId").alias("user_id")).agg(best).select("user_id", "best.*")


def unresolved_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Songs with plays that match no catalogue song by title, artist and duration, most played first."""
    lookup = keyed.song_lookup(keyed.songs(catalog), keyed.artists(catalog))
    played = plays(log).where("artist IS NOT NULL AND song IS NOT NULL").select("artist", "song", "length", "userId")
    user = F.when(user_present("userId"), F.col("userId"))
    missing = keyed.resolve_plays(played, lookup).where("song_id IS NULL").groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"), F.count_distinct(user).alias("listeners"))
    known = catalog.select(F.col("artist_name").alias("artist"), F.col("title").alias("song")).distinct().withColumn("known", F.lit(True))
    return missing.join(known, ["artist", "song"], "left").select(
        "artist", "song", "plays", "listeners", F.coalesce("known", F.lit(False)).alias("name_in_catalog")).orderBy(
        F.desc("plays"), "artist", "song")


# ---------------------------------------------------------------- runners


def peak_concurrent_streams(spark: SparkSession, input_dir: str) -> DataFrame:
    return concurrent_streams(read_input(spark, input_dir, "play_log"))


def listening_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    return longest_streaks(read_input(spark, input_dir, "play_log"))


def songs_missing_from_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return unresolved_songs(read_input(spark, input_dir, "play_log"), read_input(spark, input_dir, "song_catalog"))


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

PEAK_CONCURRENT_STREAMS_SQL = """
WITH s AS (SELECT ts AS a, ts + CAST(floor(length) AS BIGINT) * 1000 AS b FROM (SELECT DISTINCT * FROM play_log)
           WHERE page = 'NextSong' AND length >= 1 AND isfinite(length)),
days AS (SELECT DISTINCT unnest(range(a // 86400000, (b - 1) // 86400000 + 1)) AS d FROM s),
deltas AS (SELECT a AS t, 1 AS v FROM s UNION ALL SELECT b, -1 FROM s UNION ALL SELECT d * 86400000, 0 FROM days),
points AS (SELECT t, sum(sum(v)) OVER (ORDER BY t) AS n FROM deltas GROUP BY t)
SELECT CAST(make_timestamp(t * 1000) AS DATE), CAST(n AS BIGINT), t FROM points WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY t // 86400000 ORDER BY n DESC, t) = 1
"""

LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT userId, CAST(make_timestamp(ts * 1000) AS DATE) AS day FROM play_log
           WHERE page = 'NextSong' AND userId <> ''),
r AS (SELECT userId, day, day - CAST(row_number() OVER (PARTITION BY userId ORDER BY day) AS INT) AS run FROM d),
g AS (SELECT userId, CAST(count(*) AS INT) AS n, min(day) AS a, max(day) AS b FROM r GROUP BY userId, run)
SELECT userId, n, a, b FROM g QUALIFY row_number() OVER (PARTITION BY userId ORDER BY n DESC, a) = 1
"""

SONGS_MISSING_FROM_CATALOG_SQL = """
WITH artists AS (SELECT artist_id, arg_min(artist_name, (song_file, record_no)) AS artist_name FROM song_catalog GROUP BY 1),
songs AS (SELECT song_id, arg_min({'t': title, 'a': artist_id, 'd': duration}, (song_file, record_no)) AS s FROM song_catalog GROUP BY 1),
lookup AS (SELECT DISTINCT s.t AS title, artist_name, s.d AS duration FROM songs JOIN artists ON s.a = artist_id),
missing AS (SELECT artist, song, userId FROM play_log WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM lookup WHERE title = song AND artist_name = artist AND duration = length))
SELECT artist, song, count(*), count(DISTINCT nullif(userId, '')),
       EXISTS (SELECT 1 FROM song_catalog c WHERE c.artist_name = artist AND c.title = song)
FROM missing GROUP BY 1, 2
"""
