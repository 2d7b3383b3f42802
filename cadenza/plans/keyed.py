"""Keyed star profile: first-wins dimensions, a last-level user upsert and
plays resolved to at most one catalogue song.

Song records are ordered by (song_file, record_no); the first record of a
song or artist id gives the stored row.  A play resolves to the smallest
song_id whose (title, artist name, duration) equal the play's (song, artist,
length) exactly.  The fact holds exactly one row per play, numbered from 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import time as T
from cadenza.functions.text import strict_number
from cadenza.operators.filters import plays
from cadenza.operators.keys import dense_ids
from cadenza.operators.merge import first_per_key
from cadenza.operators.ranking import top_k_per_group
from cadenza.session import work_dir
from cadenza.sinks import empty_tables, table_counts
from cadenza.sources.tables import read_input

RECORD_ORDER = ["song_file", "record_no"]

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_longitude", "artist_latitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "weekday", "month", "year"]
USER_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
SONGPLAY_COLUMNS = ["songtable_id", "timestamp", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]


def songs(catalog: DataFrame) -> DataFrame:
    """One row per song_id from its first record; later records never change it."""
    return first_per_key(catalog, ["song_id"], RECORD_ORDER, SONG_COLUMNS[1:]).select(*SONG_COLUMNS)


def artists(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from the first record naming it; longitude first."""
    return first_per_key(catalog, ["artist_id"], RECORD_ORDER, ARTIST_COLUMNS[1:]).select(*ARTIST_COLUMNS)


def time_dim(log: DataFrame) -> DataFrame:
    """One row per distinct play millisecond, with the English weekday name."""
    ts = F.col("ts")
    return (plays(log).select("ts").distinct()
            .select(ts.cast("double").alias("start_time"), T.utc_hour(ts).alias("hour"),
                    T.day_of_month(ts).alias("day"), T.weekday_name(ts).alias("weekday"),
                    T.month_of(ts).alias("month"), T.year_of(ts).alias("year")))


def users(log: DataFrame) -> DataFrame:
    """One row per playing user: name and gender of the earliest play, level of
    the latest (ties: smallest, respectively greatest, values).  A play whose
    user id is empty, NULL or not a number fails the job."""
    p = plays(log).select(strict_number("userId", "int", "userId").alias("userId"),
                          "ts", "firstName", "lastName", "gender", "level")
    agg = p.groupBy("userId").agg(
        F.min(F.struct("ts", "firstName", "lastName", "gender")).alias("_first"),
        F.max(F.struct("ts", "level")).alias("_last"))
    return agg.select("userId", "_first.firstName", "_first.lastName", "_first.gender", "_last.level")


def song_lookup(songs_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """At most one song per (title, artist_name, duration): the smallest song_id."""
    named = songs_df.join(artists_df.select("artist_id", "artist_name"), "artist_id")
    return first_per_key(named, ["title", "artist_name", "duration"], ["song_id"], ["song_id", "artist_id"])


def resolve_plays(play_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left join of plays to the lookup on exact (song, artist, length).

    The lookup is unique on its key, so every play keeps exactly one row.  AQE
    broadcasts it when its measured size is under the broadcast threshold and
    falls back to a shuffle join (with skew splitting) otherwise.
    """
    lk = lookup.select(F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
                       F.col("duration").alias("_duration"), "song_id", "artist_id")
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_duration")))
    return play_rows.join(lk, cond, "left").drop("_artist", "_duration")


def songplays(log: DataFrame, songs_df: DataFrame, artists_df: DataFrame) -> DataFrame:
    """Exactly one row per play, numbered 1..n.

    The numbering is taken on the filtered log scan, before the join, so no
    extra pass over the joined fact is needed.
    """
    p = plays(log).select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist", "length")
    numbered = dense_ids(p, "songtable_id", start=1)
    resolved = resolve_plays(numbered, song_lookup(songs_df, artists_df))
    return resolved.select(
        "songtable_id", F.col("ts").cast("double").alias("timestamp"), F.col("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))


# ---------------------------------------------------------------- queries


def matched_play_counts(log: DataFrame, catalog: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Plays resolved by the keyed rule, counted per matched title (and ``by``).

    Plays are first counted per (song, artist, length) and ``by`` with a
    map-side-combined aggregate, so the lookup join sees distinct triples
    rather than every play.  The title of a resolved song equals the play's
    song text, because resolution requires it.
    """
    by = by or []
    counts = plays(log).groupBy(*by, "song", "artist", "length").agg(F.count(F.lit(1)).alias("_n"))
    lk = song_lookup(songs(catalog), artists(catalog)).select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"), F.col("duration").alias("_duration"))
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_duration")))
    return counts.join(lk, cond, "inner").select(*by, F.col("_title").alias("title"), "_n")


def popular_song_counts(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Top-k titles by resolved plays; ranks follow plays desc, then title."""
    counts = (matched_play_counts(log, catalog).groupBy("title")
              .agg(F.sum("_n").cast("bigint").alias("plays")))
    ranked = top_k_per_group(counts, [], [F.col("plays").desc(), F.col("title").asc()], k)
    return ranked.select("rank", "title", "plays")


def popular_song_counts_by_gender(log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Top-k titles per listener gender (from the keyed users dimension)."""
    per_user = matched_play_counts(log, catalog, ["userId"])
    user_gender = users(log).select(F.col("userId").alias("_uid"), "gender")
    with_gender = per_user.join(user_gender, F.col("userId").cast("int") == F.col("_uid"), "left")
    counts = with_gender.groupBy("gender", "title").agg(F.sum("_n").cast("bigint").alias("plays"))
    ranked = top_k_per_group(counts, ["gender"], [F.col("plays").desc(), F.col("title").asc()], k)
    return ranked.select("gender", "rank", "title", "plays")


def traffic_by_day_from(fact: DataFrame) -> DataFrame:
    """Fact rows per UTC day of their epoch-ms timestamp, with the weekday."""
    ms = F.col("timestamp").cast("long")
    return (fact.select(T.utc_date(ms).alias("d"))
            .groupBy("d").agg(F.count(F.lit(1)).alias("plays"))
            .select(F.year("d").alias("year"), F.month("d").alias("month"), F.dayofmonth("d").alias("day"),
                    F.date_format("d", "EEEE").alias("weekday"), "plays"))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in ascending key order."""
    return df.orderBy(F.col(key).asc()).limit(n)


# ---------------------------------------------------------------- runners


def _inputs(spark: SparkSession, input_dir: str):
    return read_input(spark, input_dir, "play_log"), read_input(spark, input_dir, "song_catalog")


def keyed_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    return songs(read_input(spark, input_dir, "song_catalog"))


def keyed_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    return artists(read_input(spark, input_dir, "song_catalog"))


def keyed_time(spark: SparkSession, input_dir: str) -> DataFrame:
    return time_dim(read_input(spark, input_dir, "play_log"))


def keyed_users(spark: SparkSession, input_dir: str) -> DataFrame:
    return users(read_input(spark, input_dir, "play_log"))


def keyed_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    log, catalog = _inputs(spark, input_dir)
    return songplays(log, songs(catalog), artists(catalog))


def popular_songs(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    log, catalog = _inputs(spark, input_dir)
    return popular_song_counts(log, catalog, k)


def popular_songs_by_gender(spark: SparkSession, input_dir: str, k: int = 5) -> DataFrame:
    log, catalog = _inputs(spark, input_dir)
    return popular_song_counts_by_gender(log, catalog, k)


def traffic_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    # The keyed fact holds exactly one row per play, so its daily counts are
    # the plays' daily counts; the song lookup does not change them.
    log = read_input(spark, input_dir, "play_log")
    return traffic_by_day_from(plays(log).select(F.col("ts").cast("double").alias("timestamp")))


def preview_rows(spark: SparkSession, input_dir: str, table: str = "songs") -> DataFrame:
    log, catalog = _inputs(spark, input_dir)
    builders = {
        "songs": (lambda: songs(catalog), "song_id"),
        "artists": (lambda: artists(catalog), "artist_id"),
        "time": (lambda: time_dim(log), "start_time"),
        "users": (lambda: users(log), "userId"),
        "songplays": (lambda: songplays(log, songs(catalog), artists(catalog)), "songtable_id"),
    }
    build, key = builders[table]
    return preview(build(), key)


SONGPLAYS = ("songtable_id long, timestamp double, user_id string, level string, song_id string, artist_id string, "
             "session_id long, location string, user_agent string")


def load_star(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the five keyed tables under ``output_dir``, replacing earlier contents.

    Songs and artists are written first and read back, and plays are resolved
    against the stored dimensions.  Returns table_name and row_count per table,
    counted from the written files.
    """
    out = (output_dir or work_dir(spark, "keyed_star")).rstrip("/")
    log, catalog = _inputs(spark, input_dir)
    paths = {name: f"{out}/{name}" for name in ("songs", "artists", "time", "users", "songplays")}
    # All five are emptied first: a load that fails leaves no old facts beside new dimensions.
    frames = {"songs": songs(catalog), "artists": artists(catalog), "time": time_dim(log), "users": users(log)}
    empty_tables(spark, {paths[name]: frame for name, frame in frames.items()})
    empty_tables(spark, {paths["songplays"]: spark.createDataFrame([], SONGPLAYS)})
    songs(catalog).write.mode("overwrite").parquet(paths["songs"])
    artists(catalog).write.mode("overwrite").parquet(paths["artists"])
    stored_songs = spark.read.parquet(paths["songs"])
    stored_artists = spark.read.parquet(paths["artists"])
    time_dim(log).write.mode("overwrite").parquet(paths["time"])
    users(log).write.mode("overwrite").parquet(paths["users"])
    songplays(log, stored_songs, stored_artists).write.mode("overwrite").parquet(paths["songplays"])
    return table_counts(spark, paths)


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

KEYED_SONGS_SQL = """
SELECT song_id, title, artist_id, year, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song_file, record_no) AS rn
  FROM song_catalog) WHERE rn = 1
"""

KEYED_ARTISTS_SQL = """
SELECT artist_id, artist_name, artist_location, artist_longitude, artist_latitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_file, record_no) AS rn
  FROM song_catalog) WHERE rn = 1
"""

KEYED_TIME_SQL = """
SELECT CAST(ts AS DOUBLE) AS start_time,
       CAST(hour(make_timestamp(ts * 1000)) AS INT) AS hour,
       CAST(day(make_timestamp(ts * 1000)) AS INT) AS day,
       dayname(make_timestamp(ts * 1000)) AS weekday,
       CAST(month(make_timestamp(ts * 1000)) AS INT) AS month,
       CAST(year(make_timestamp(ts * 1000)) AS INT) AS year
FROM (SELECT DISTINCT ts FROM play_log WHERE page = 'NextSong')
"""

KEYED_USERS_SQL = """
WITH p AS (SELECT CAST(userId AS INT) AS userId, ts, firstName, lastName, gender, level
           FROM play_log WHERE page = 'NextSong'),
f AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts, firstName, lastName, gender) AS rf,
             row_number() OVER (PARTITION BY userId ORDER BY ts DESC, level DESC) AS rl FROM p)
SELECT a.userId, a.firstName, a.lastName, a.gender, b.level
FROM f a JOIN f b ON a.userId = b.userId AND a.rf = 1 AND b.rl = 1
"""

_RESOLVED_SQL = """
WITH s AS (SELECT song_id, title, artist_id, duration FROM (
             SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY song_file, record_no) AS rn
             FROM song_catalog) WHERE rn = 1),
a AS (SELECT artist_id, artist_name FROM (
             SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY song_file, record_no) AS rn
             FROM song_catalog) WHERE rn = 1),
lk AS (SELECT title, artist_name, duration, min(song_id) AS song_id
       FROM s JOIN a USING (artist_id) GROUP BY ALL),
lk2 AS (SELECT lk.*, s.artist_id FROM lk JOIN s USING (song_id)),
r AS (SELECT p.*, lk2.song_id, lk2.artist_id AS matched_artist_id, lk2.title AS matched_title
      FROM play_log p LEFT JOIN lk2
        ON p.song = lk2.title AND p.artist = lk2.artist_name AND p.length = lk2.duration
      WHERE p.page = 'NextSong')
"""

POPULAR_SONGS_SQL = _RESOLVED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, title) AS INT) AS rank, title, plays FROM (
  SELECT matched_title AS title, count(*) AS plays FROM r WHERE song_id IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10
"""

POPULAR_SONGS_BY_GENDER_SQL = _RESOLVED_SQL + """
, u AS (SELECT userId, gender FROM (
     SELECT CAST(userId AS INT) AS userId, gender,
            row_number() OVER (PARTITION BY CAST(userId AS INT) ORDER BY ts, firstName, lastName, gender) AS rn
     FROM play_log WHERE page = 'NextSong') WHERE rn = 1)
SELECT gender, CAST(row_number() OVER (PARTITION BY gender ORDER BY plays DESC, title) AS INT) AS rank,
       title, plays FROM (
  SELECT u.gender, matched_title AS title, count(*) AS plays
  FROM r LEFT JOIN u ON CAST(r.userId AS INT) = u.userId
  WHERE song_id IS NOT NULL GROUP BY 1, 2)
QUALIFY rank <= 5
"""

TRAFFIC_BY_DAY_SQL = """
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, CAST(day(d) AS INT) AS day,
       dayname(d) AS weekday, count(*) AS plays
FROM (SELECT CAST(make_timestamp(ts * 1000) AS DATE) AS d FROM play_log WHERE page = 'NextSong')
GROUP BY d
"""

PREVIEW_ROWS_SQL = KEYED_SONGS_SQL.strip() + "\nORDER BY song_id LIMIT 5\n"
