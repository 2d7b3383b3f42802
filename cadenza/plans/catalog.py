"""Catalogue deliveries: validate raw JSON lines, quarantine bad ones, and
merge accepted songs into the keyed songs table.

A non-empty line is 'malformed' unless it is exactly one JSON object; else
'missing_field' when song_id, title, artist_id, artist_name or duration is
absent or null; else 'bad_type' when a text field is not a string, duration
not a number, or a present year not an integer; otherwise accepted.  Batch
records are ordered by (file_path, line_no) and come after every stored row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.keys import stage
from cadenza.operators.merge import first_per_key, insert_ignore, upsert_columns, upsert_rows
from cadenza.plans import keyed
from cadenza.session import work_dir
from cadenza.sinks import path_exists
from cadenza.sources.json_text import parse_song_lines
from cadenza.sources.tables import read_input

REQUIRED = ["song_id", "title", "artist_id", "artist_name", "duration"]
TYPED = ["title", "artist_id", "artist_name", "song_id", "duration"]
ORDER = ["file_path", "line_no"]
SONG_COLUMNS = keyed.SONG_COLUMNS


def classify(drop_lines: DataFrame) -> DataFrame:
    """One row per non-empty line with status, reason and the parsed fields."""
    parsed = parse_song_lines(drop_lines.where(F.col("line") != ""))
    missing = F.lit(False)
    for f in REQUIRED:
        missing = missing | ~F.col(f"{f}__present")
    bad = F.lit(False)
    for f in TYPED:
        bad = bad | ~F.col(f"{f}__ok")
    bad = bad | (F.col("year__present") & ~F.col("year__ok"))
    reason = (F.when(~F.col("_obj"), F.lit("malformed")).when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_type")))
    return parsed.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))


def accepted_songs(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == "accepted").select(*ORDER, *SONG_COLUMNS)


def ingest_report(classified: DataFrame) -> DataFrame:
    return classified.select("file_path", "line_no", "status", "reason",
                             F.when(F.col("status") == "accepted", F.col("song_id")).alias("song_id"))


def apply_insert_ignore(target: DataFrame, batch: DataFrame) -> DataFrame:
    return insert_ignore(target.select(*SONG_COLUMNS), batch, ["song_id"], ORDER)


def apply_upsert_last(target: DataFrame, batch: DataFrame) -> DataFrame:
    return upsert_rows(target.select(*SONG_COLUMNS), batch, ["song_id"], ORDER)


def first_records(drop_lines: DataFrame) -> DataFrame:
    """Each file's first line only, parsed with exact-case keys; fields of the
    wrong type are NULL; files whose first line is not one object give no row."""
    first = first_per_key(drop_lines, ["file_path"], ["line_no"], ["line"])
    parsed = parse_song_lines(first)
    return parsed.where(F.col("_obj")).select("file_path", "song_id", "title", "artist_id", "artist_name",
                                              "duration", "year")


def upsert_users(prior: DataFrame, log: DataFrame) -> DataFrame:
    """Stored users keep name and gender; every playing user's level becomes
    that of their latest play (ties: greatest level).  New users take name and
    gender from their earliest play (ties: smallest values).  Plays whose user
    id is not a number name no user and are left out."""
    from cadenza.operators.filters import plays
    batch = plays(log).select(F.col("userId").try_cast("bigint").alias("user_id"), "ts",
                              F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                              "gender", "level").where(F.col("user_id").isNotNull())
    return upsert_columns(prior.select("user_id", "first_name", "last_name", "gender", "level"), batch,
                          ["user_id"], ["ts"], ["level"])


# ---------------------------------------------------------------- runners


def _batch(spark: SparkSession, input_dir: str) -> DataFrame:
    return accepted_songs(classify(read_input(spark, input_dir, "song_drop_lines")))


def songs_insert_ignore(spark: SparkSession, input_dir: str) -> DataFrame:
    target = keyed.songs(read_input(spark, input_dir, "song_catalog"))
    return apply_insert_ignore(target, _batch(spark, input_dir))


def songs_upsert_last(spark: SparkSession, input_dir: str) -> DataFrame:
    target = keyed.songs(read_input(spark, input_dir, "song_catalog"))
    return apply_upsert_last(target, _batch(spark, input_dir))


def drop_first_records(spark: SparkSession, input_dir: str) -> DataFrame:
    return first_records(read_input(spark, input_dir, "song_drop_lines"))


def users_level_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    return upsert_users(read_input(spark, input_dir, "user_dim_prior"), read_input(spark, input_dir, "play_log"))


def catalog_drop_ingest(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Validate a delivery, write rejected lines with their reason to
    ``<output_dir>/quarantine`` and upsert accepted songs (last record per
    song_id wins) into the songs table under ``<output_dir>/songs``.

    The songs table is kept as complete snapshots ``songs/version=N``: a run
    merges into the latest finished snapshot (or, the first time, the keyed
    songs of the catalogue) and writes the next one, so a run that stops
    midway never damages the table.  ``current_songs`` reads it.  Returns one
    row per non-empty line."""
    out = (output_dir or work_dir(spark, "catalog")).rstrip("/")
    classified = stage(classify(read_input(spark, input_dir, "song_drop_lines")), "classified")
    (classified.where(F.col("status") == "rejected").select("file_path", "line_no", "line", "reason")
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    latest = latest_songs_version(spark, out)
    if latest is None:
        target = keyed.songs(read_input(spark, input_dir, "song_catalog"))
    else:
        target = spark.read.parquet(f"{out}/songs/version={latest}").select(*SONG_COLUMNS)
    merged = apply_upsert_last(target, accepted_songs(classified))
    merged.write.mode("overwrite").parquet(f"{out}/songs/version={(latest or 0) + 1}")
    return ingest_report(classified)


def latest_songs_version(spark: SparkSession, out: str) -> int | None:
    """Highest songs snapshot whose write finished (it has a _SUCCESS marker)."""
    version = 1
    latest = None
    while path_exists(spark, f"{out}/songs/version={version}"):
        if path_exists(spark, f"{out}/songs/version={version}/_SUCCESS"):
            latest = version
        version += 1
    return latest


def current_songs(spark: SparkSession, out: str) -> DataFrame:
    """The songs table as of the latest finished ingest."""
    latest = latest_songs_version(spark, out)
    if latest is None:
        raise FileNotFoundError(f"no finished songs snapshot under {out}/songs")
    return spark.read.parquet(f"{out}/songs/version={latest}").select(*SONG_COLUMNS)


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

_CLASSIFY_CTE = """
WITH l AS (SELECT file_path, line_no, line, json_valid(line) AND json_type(line) = 'OBJECT' AS obj
           FROM song_drop_lines WHERE line <> ''),
f AS (SELECT *,
        CASE WHEN obj THEN json_type(line, '$.song_id') END AS t_song_id,
        CASE WHEN obj THEN json_type(line, '$.title') END AS t_title,
        CASE WHEN obj THEN json_type(line, '$.artist_id') END AS t_artist_id,
        CASE WHEN obj THEN json_type(line, '$.artist_name') END AS t_artist_name,
        CASE WHEN obj THEN json_type(line, '$.duration') END AS t_duration,
        CASE WHEN obj THEN json_type(line, '$.year') END AS t_year
      FROM l),
c AS (SELECT *,
        CASE WHEN NOT obj THEN 'malformed'
             WHEN coalesce(t_song_id, 'NULL') = 'NULL' OR coalesce(t_title, 'NULL') = 'NULL'
               OR coalesce(t_artist_id, 'NULL') = 'NULL' OR coalesce(t_artist_name, 'NULL') = 'NULL'
               OR coalesce(t_duration, 'NULL') = 'NULL' THEN 'missing_field'
             WHEN t_song_id <> 'VARCHAR' OR t_title <> 'VARCHAR' OR t_artist_id <> 'VARCHAR'
               OR t_artist_name <> 'VARCHAR' OR t_duration NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
               OR coalesce(t_year, 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_type'
        END AS reason
      FROM f),
acc AS (SELECT file_path, line_no, line ->> '$.song_id' AS song_id, line ->> '$.title' AS title,
               line ->> '$.artist_id' AS artist_id, CAST(line ->> '$.year' AS INT) AS year,
               CAST(line ->> '$.duration' AS DOUBLE) AS duration
        FROM c WHERE reason IS NULL),
tgt AS (SELECT song_id, title, artist_id, year, duration FROM song_catalog
        QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY song_file, record_no) = 1)
"""

CATALOG_DROP_INGEST_SQL = _CLASSIFY_CTE + """
SELECT file_path, line_no, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason,
       CASE WHEN reason IS NULL THEN line ->> '$.song_id' END AS song_id
FROM c
"""

SONGS_UPSERT_LAST_SQL = _CLASSIFY_CTE + """
, u AS (SELECT song_id, title, artist_id, year, duration, 0 AS src, NULL AS file_path, NULL AS line_no FROM tgt
        UNION ALL SELECT song_id, title, artist_id, year, duration, 1, file_path, line_no FROM acc)
SELECT song_id, title, artist_id, year, duration FROM u
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src DESC, file_path DESC, line_no DESC) = 1
"""

SONGS_INSERT_IGNORE_SQL = _CLASSIFY_CTE + """
SELECT * FROM tgt
UNION ALL
SELECT song_id, title, artist_id, year, duration FROM acc
WHERE song_id NOT IN (SELECT song_id FROM tgt)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path, line_no) = 1
"""

DROP_FIRST_RECORDS_SQL = """
WITH f AS (SELECT file_path, line FROM song_drop_lines
           QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY line_no) = 1),
o AS (SELECT * FROM f WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT')
SELECT file_path,
       CASE WHEN json_type(line, '$.song_id') = 'VARCHAR' THEN line ->> '$.song_id' END AS song_id,
       CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN line ->> '$.title' END AS title,
       CASE WHEN json_type(line, '$.artist_id') = 'VARCHAR' THEN line ->> '$.artist_id' END AS artist_id,
       CASE WHEN json_type(line, '$.artist_name') = 'VARCHAR' THEN line ->> '$.artist_name' END AS artist_name,
       CASE WHEN json_type(line, '$.duration') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(line ->> '$.duration' AS DOUBLE) END AS duration,
       CASE WHEN json_type(line, '$.year') IN ('BIGINT', 'UBIGINT') THEN CAST(line ->> '$.year' AS INT) END AS year
FROM o
"""

USERS_LEVEL_UPSERT_SQL = """
WITH p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, firstName, lastName, gender, level
           FROM play_log WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
firsts AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id
                                                     ORDER BY ts, firstName, lastName, gender) = 1),
lasts AS (SELECT user_id, level FROM p QUALIFY row_number() OVER (PARTITION BY user_id
                                                                 ORDER BY ts DESC, level DESC) = 1)
SELECT coalesce(t.user_id, f.user_id) AS user_id,
       CASE WHEN t.user_id IS NOT NULL THEN t.first_name ELSE f.firstName END AS first_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.last_name ELSE f.lastName END AS last_name,
       CASE WHEN t.user_id IS NOT NULL THEN t.gender ELSE f.gender END AS gender,
       CASE WHEN l.user_id IS NOT NULL THEN l.level ELSE t.level END AS level
FROM user_dim_prior t FULL JOIN firsts f ON t.user_id = f.user_id
LEFT JOIN lasts l ON l.user_id = coalesce(t.user_id, f.user_id)
"""
