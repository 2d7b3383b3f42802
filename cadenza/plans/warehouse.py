"""Warehouse star profile: typed staging tables, then the star by
insert-select with distinct-tuple dimensions.

Differences from the keyed profile: songs keep every record, artists and
users are distinct tuples (an id can repeat), time has one row per play
second, and a play joins every raw song record with its exact (title, artist
name, duration), misses kept.  Fact ids run 0..n-1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import time as T
from cadenza.operators.filters import known_user_plays, plays
from cadenza.operators.keys import dense_ids, stage
from cadenza.operators.quality import duplicate_keys, orphan_references, require_not_null
from cadenza.schemas import STAGING_EVENTS, STAGING_SONGS
from cadenza.session import work_dir
from cadenza.sinks import empty_tables, path_exists, table_counts
from cadenza.sources.tables import read_input

FACT_REQUIRED = ["ts", "userId", "level", "sessionId", "location", "userAgent"]
SONGPLAY_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]

SONGPLAYS = ("songplay_id long, start_time timestamp, user_id string, level string, song_id string, "
             "artist_id string, session_id double, location string, user_agent string")


def staging_events(log: DataFrame) -> DataFrame:
    """Every log row in the staging types (session id as double); ANSI casts
    make a value that does not fit fail the job."""
    session = F.col("sessionId").cast("double")
    exact = F.when(F.col("sessionId").isNull() | (session.cast("bigint") == F.col("sessionId")), session).otherwise(
        F.raise_error(F.concat(F.lit("session id does not fit a double: "), F.col("sessionId").cast("string"))).cast("double"))
    return log.select(*[(exact if f.name == "sessionId" else F.col(f.name).cast(f.dataType)).alias(f.name)
                        for f in STAGING_EVENTS.fields])


def staging_songs(catalog: DataFrame) -> DataFrame:
    return catalog.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGING_SONGS.fields])


def songs(staged_songs: DataFrame) -> DataFrame:
    """Every staged record, copies included."""
    return staged_songs.select("song_id", "title", "artist_id", "year", "duration")


def artists(staged_songs: DataFrame) -> DataFrame:
    """Distinct whole tuples: an artist whose records disagree has several rows."""
    return staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude")).distinct()


def users(staged_events: DataFrame) -> DataFrame:
    """Distinct user tuples over plays with a non-NULL user id."""
    return known_user_plays(staged_events).select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level").distinct()


def time_dim(staged_events: DataFrame) -> DataFrame:
    """One row per distinct play second (ts integer-divided by 1000)."""
    sec = plays(staged_events).select(F.floor(F.col("ts") / 1000).alias("s")).distinct()
    ms = F.col("s") * 1000
    return sec.select(
        F.timestamp_seconds("s").alias("start_time"), T.utc_hour(ms).alias("hour"),
        T.day_of_month(ms).alias("day"), T.iso_week(ms).alias("week"), T.month_of(ms).alias("month"),
        T.year_of(ms).alias("year"), T.weekday_sunday_zero_text(ms).alias("weekday"))


def songplays(staged_events: DataFrame, staged_songs: DataFrame, check: bool = True, start: int = 0) -> DataFrame:
    """Each play joined to every staged song with equal title, artist name and
    duration; a miss keeps one row with NULL ids.  Fails before producing rows
    when a play holds NULL in a required column (every fact row takes those
    columns from its play, so the plays are checked)."""
    p = plays(staged_events)
    if check:
        require_not_null(p, FACT_REQUIRED, "warehouse songplays")
    s = staged_songs.select(F.col("title").alias("_t"), F.col("artist_name").alias("_a"),
                            F.col("duration").alias("_d"), "song_id", "artist_id")
    cond = (F.col("song") == F.col("_t")) & (F.col("artist") == F.col("_a")) & (F.col("length") == F.col("_d"))
    joined = p.join(s, cond, "left").select(
        T.epoch_ms_to_whole_second("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))
    return dense_ids(joined, "songplay_id", start=start).select(*SONGPLAY_COLUMNS)


def key_audit(songs_df: DataFrame, artists_df: DataFrame, users_df: DataFrame, time_df: DataFrame,
              fact: DataFrame) -> DataFrame:
    """Nine checks: duplicate primary keys and orphan foreign keys."""
    checks = [
        ("dup_song_id", duplicate_keys(songs_df, ["song_id"])),
        ("dup_artist_id", duplicate_keys(artists_df, ["artist_id"])),
        ("dup_user_id", duplicate_keys(users_df, ["user_id"])),
        ("dup_start_time", duplicate_keys(time_df, ["start_time"])),
        ("dup_songplay_id", duplicate_keys(fact, ["songplay_id"])),
        ("orphan_song_id", orphan_references(fact, "song_id", songs_df, "song_id")),
        ("orphan_artist_id", orphan_references(fact, "artist_id", artists_df, "artist_id")),
        ("orphan_user_id", orphan_references(fact, "user_id", users_df, "user_id")),
        ("orphan_start_time", orphan_references(fact, "start_time", time_df, "start_time")),
    ]
    parts = [df.select(F.lit(name).alias("check_name"), F.col("violations").cast("bigint")) for name, df in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- runners


def _staged(spark: SparkSession, input_dir: str):
    return (staging_events(read_input(spark, input_dir, "play_log")),
            staging_songs(read_input(spark, input_dir, "song_catalog")))


def warehouse_songs(spark: SparkSession, input_dir: str) -> DataFrame:
    return songs(staging_songs(read_input(spark, input_dir, "song_catalog")))


def warehouse_artists(spark: SparkSession, input_dir: str) -> DataFrame:
    return artists(staging_songs(read_input(spark, input_dir, "song_catalog")))


def warehouse_users(spark: SparkSession, input_dir: str) -> DataFrame:
    return users(staging_events(read_input(spark, input_dir, "play_log")))


def warehouse_time(spark: SparkSession, input_dir: str) -> DataFrame:
    return time_dim(staging_events(read_input(spark, input_dir, "play_log")))


def warehouse_songplays(spark: SparkSession, input_dir: str) -> DataFrame:
    ev, sg = _staged(spark, input_dir)
    return songplays(ev, sg)


def load_staging(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write staging_events and staging_songs, each replaced whole.

    A value that does not fit its staging type fails the write job; the
    folder is then left empty, never half-loaded.
    """
    out = (output_dir or work_dir(spark, "warehouse")).rstrip("/")
    ev, sg = _staged(spark, input_dir)
    paths = {"staging_events": f"{out}/staging_events", "staging_songs": f"{out}/staging_songs"}
    ev.write.mode("overwrite").parquet(paths["staging_events"])
    sg.write.mode("overwrite").parquet(paths["staging_songs"])
    return table_counts(spark, paths)


def load_star(spark: SparkSession, input_dir: str, output_dir: str | None = None, reset: bool = True) -> DataFrame:
    """Stage, then write users, songs, artists, time and songplays.

    With ``reset`` every table is emptied first, so a rerun gives the same
    tables; without it each statement appends, as an insert-select does, and
    a rerun adds a second copy whose ids continue after the highest one.  The fact is checked for NULL required columns
    before it is written; tables loaded before a failed check stay loaded."""
    out = (output_dir or work_dir(spark, "warehouse")).rstrip("/")
    mode = "overwrite" if reset else "append"
    load_staging(spark, input_dir, out)
    ev = spark.read.schema(STAGING_EVENTS).parquet(f"{out}/staging_events")
    sg = spark.read.schema(STAGING_SONGS).parquet(f"{out}/staging_songs")
    paths = {name: f"{out}/{name}" for name in ("users", "songs", "artists", "time", "songplays")}
    start = 0
    if reset:
        # All five are emptied first: a refused fact leaves no earlier fact beside new dimensions.
        empty_tables(spark, {paths["users"]: users(ev), paths["songs"]: songs(sg), paths["artists"]: artists(sg),
                             paths["time"]: time_dim(ev), paths["songplays"]: spark.createDataFrame([], SONGPLAYS)})
    elif path_exists(spark, paths["songplays"]):
        last = spark.read.parquet(paths["songplays"]).agg(F.max("songplay_id")).first()[0]
        start = 0 if last is None else last + 1
    users(ev).write.mode(mode).parquet(paths["users"])
    songs(sg).write.mode(mode).parquet(paths["songs"])
    artists(sg).write.mode(mode).parquet(paths["artists"])
    time_dim(ev).write.mode(mode).parquet(paths["time"])
    songplays(ev, sg, start=start).write.mode(mode).parquet(paths["songplays"])
    return table_counts(spark, paths)


def star_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the warehouse star built from the inputs.  Each table is built
    once and staged, so the nine checks read stored tables instead of each
    rebuilding its own copy."""
    ev, sg = _staged(spark, input_dir)
    tables = [stage(df, f"audit-{name}") for name, df in (
        ("songs", songs(sg)), ("artists", artists(sg)), ("users", users(ev)), ("time", time_dim(ev)),
        ("songplays", songplays(ev, sg, check=False)))]
    return key_audit(*tables)


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

WAREHOUSE_SONGS_SQL = "SELECT song_id, title, artist_id, year, duration FROM song_catalog"

WAREHOUSE_ARTISTS_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM song_catalog
"""

WAREHOUSE_USERS_SQL = """
SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM play_log WHERE page = 'NextSong' AND userId IS NOT NULL
"""

WAREHOUSE_TIME_SQL = """
SELECT make_timestamp(s * 1000000) AS start_time,
       CAST(hour(make_timestamp(s * 1000000)) AS INT) AS hour,
       CAST(day(make_timestamp(s * 1000000)) AS INT) AS day,
       CAST(week(make_timestamp(s * 1000000)) AS INT) AS week,
       CAST(month(make_timestamp(s * 1000000)) AS INT) AS month,
       CAST(year(make_timestamp(s * 1000000)) AS INT) AS year,
       CAST(dayofweek(make_timestamp(s * 1000000)) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT ts // 1000 AS s FROM play_log WHERE page = 'NextSong')
"""

STAR_KEY_AUDIT_SQL = """
WITH p AS (SELECT * FROM play_log WHERE page = 'NextSong'),
f AS (SELECT make_timestamp((p.ts // 1000) * 1000000) AS start_time, p.userId AS user_id,
             s.song_id, s.artist_id
      FROM p LEFT JOIN song_catalog s
        ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration),
songs AS (SELECT song_id FROM song_catalog),
artists AS (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
            FROM song_catalog),
users AS (SELECT DISTINCT userId AS user_id, firstName, lastName, gender, level FROM p WHERE userId IS NOT NULL),
tm AS (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS start_time FROM p)
SELECT 'dup_song_id' AS check_name,
       (SELECT count(*) FROM (SELECT song_id FROM songs GROUP BY 1 HAVING count(*) > 1)) AS violations
UNION ALL SELECT 'dup_artist_id', (SELECT count(*) FROM (SELECT artist_id FROM artists GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dup_user_id', (SELECT count(*) FROM (SELECT user_id FROM users GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dup_start_time', (SELECT count(*) FROM (SELECT start_time FROM tm GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dup_songplay_id', 0
UNION ALL SELECT 'orphan_song_id', (SELECT count(*) FROM f WHERE song_id IS NOT NULL
                                    AND song_id NOT IN (SELECT song_id FROM songs))
UNION ALL SELECT 'orphan_artist_id', (SELECT count(*) FROM f WHERE artist_id IS NOT NULL
                                      AND artist_id NOT IN (SELECT artist_id FROM artists))
UNION ALL SELECT 'orphan_user_id', (SELECT count(*) FROM f WHERE user_id IS NOT NULL
                                    AND user_id NOT IN (SELECT user_id FROM users))
UNION ALL SELECT 'orphan_start_time', (SELECT count(*) FROM f WHERE start_time IS NOT NULL
                                       AND start_time NOT IN (SELECT start_time FROM tm))
"""
