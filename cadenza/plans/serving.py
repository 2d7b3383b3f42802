"""Serving profile: one play extract from the daily CSV export, then three
query-shaped tables keyed for their lookups.

Records are ordered by (file_path, line_no) of their source line; when several
records share a table key, the last one wins whole.  Key fields and lengths
must parse as numbers, otherwise the job fails.  Each table is stored with the
rows of a partition key together, sorted by its clustering key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.text import strict_number
from cadenza.operators.keys import stage
from cadenza.operators.merge import last_per_key
from cadenza.schemas import CSV_EVENT, EXTRACT, EXTRACT_FIELDS
from cadenza.session import work_dir
from cadenza.sinks import ensure_replaceable, table_counts
from cadenza.sources.csv_text import parse_lines, read_quoted_csv, write_quoted_csv
from cadenza.sources.tables import read_input

ORDER = ["file_path", "line_no"]

BY_SESSION = ["session_id", "itemInSession", "artist_name", "song_title", "length"]
BY_USER_SESSION = ["session_id", "user_id", "itemInSession", "artist_name", "song_title", "first_name",
                   "last_name", "length"]
BY_TITLE = ["song_title", "user_id", "first_name", "last_name"]

LAYOUT = {  # partition key, clustering key
    "song_info_by_session": (["session_id"], ["itemInSession"]),
    "song_info_by_id": (["session_id", "user_id"], ["itemInSession"]),
    "song_info_by_title": (["song_title"], ["user_id"]),
}


def extract_with_order(csv_lines: DataFrame) -> DataFrame:
    """Data lines with a non-empty artist, as the 11 extract fields plus their
    source position; page is not looked at and repeats stay."""
    records = parse_lines(csv_lines, CSV_EVENT)
    return records.where(F.col("artist") != "").select(*ORDER, *EXTRACT_FIELDS)


def extract(csv_lines: DataFrame) -> DataFrame:
    return extract_with_order(csv_lines).select(*EXTRACT_FIELDS)


def by_session(ext: DataFrame) -> DataFrame:
    keyed = ext.select(*ORDER,
                       strict_number("sessionId", "int", "sessionId").alias("session_id"),
                       strict_number("itemInSession", "int", "itemInSession").alias("itemInSession"),
                       F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
                       strict_number("length", "float", "length").alias("length"))
    return last_per_key(keyed, ["session_id", "itemInSession"], ORDER, BY_SESSION[2:]).select(*BY_SESSION)


def by_user_session(ext: DataFrame) -> DataFrame:
    keyed = ext.select(*ORDER,
                       strict_number("sessionId", "int", "sessionId").alias("session_id"),
                       strict_number("userId", "int", "userId").alias("user_id"),
                       strict_number("itemInSession", "int", "itemInSession").alias("itemInSession"),
                       F.col("artist").alias("artist_name"), F.col("song").alias("song_title"),
                       F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                       strict_number("length", "float", "length").alias("length"))
    return last_per_key(keyed, ["session_id", "user_id", "itemInSession"], ORDER,
                        BY_USER_SESSION[3:]).select(*BY_USER_SESSION)


def by_title(ext: DataFrame) -> DataFrame:
    keyed = ext.select(*ORDER, F.col("song").alias("song_title"),
                       strict_number("userId", "int", "userId").alias("user_id"),
                       F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"))
    return last_per_key(keyed, ["song_title", "user_id"], ORDER, ["first_name", "last_name"]).select(*BY_TITLE)


def store_clustered(df: DataFrame, path: str, partition_key: list[str], clustering: list[str]) -> None:
    """Write the rows of each partition key together, sorted by the key and then
    the clustering columns.  A very heavy key is split over several files."""
    (df.hint("rebalance", *partition_key).sortWithinPartitions(*partition_key, *clustering)
     .write.mode("overwrite").parquet(path))


def write_bucketed(df: DataFrame, table: str, path: str, partition_key: list[str], clustering: list[str],
                   buckets: int) -> DataFrame:
    """Save ``df`` as an external catalog table at ``path``, bucketed by
    ``partition_key`` and sorted by it and ``clustering``, replacing an earlier
    external table of that name (never a managed one); returns the table."""
    spark = df.sparkSession
    ensure_replaceable(spark, table)
    # One task per bucket, so each bucket is one sorted file.
    (df.repartition(buckets, *partition_key).write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, *partition_key).sortBy(*partition_key, *clustering).saveAsTable(table))
    return spark.table(table)


# ---------------------------------------------------------------- lookups


def song_at(by_session_df: DataFrame, session_id: int, item: int) -> DataFrame:
    return (by_session_df.where((F.col("session_id") == session_id) & (F.col("itemInSession") == item))
            .select("artist_name", "song_title", "length"))


def playlist(by_user_session_df: DataFrame, session_id: int, user_id: int) -> DataFrame:
    rows = by_user_session_df.where((F.col("session_id") == session_id) & (F.col("user_id") == user_id))
    # One user's session is a small group; the window orders just those rows.
    w = Window.partitionBy("session_id", "user_id").orderBy("itemInSession")
    return rows.select(F.row_number().over(w).cast("int").alias("position"),
                       F.col("itemInSession").alias("item_in_session"), "artist_name", "song_title",
                       "first_name", "last_name").orderBy("position")


def listeners(by_title_df: DataFrame, title: str) -> DataFrame:
    return (by_title_df.where(F.col("song_title") == title)
            .select("user_id", "first_name", "last_name").orderBy("user_id"))


def first_record_keys(ext: DataFrame) -> dict:
    """Keys of the first extract record (file_path, line_no order): the default
    lookup arguments when the caller gives none."""
    first = ext.agg(F.min_by(F.struct("sessionId", "itemInSession", "userId", "song"),
                             F.struct(*ORDER)).alias("k")).first()["k"]
    return {"session_id": int(first["sessionId"]), "item": int(first["itemInSession"]),
            "user_id": int(first["userId"]), "title": first["song"]}


# ---------------------------------------------------------------- runners


def _extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return extract_with_order(read_input(spark, input_dir, "activity_csv_lines"))


def serving_extract(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the extract as one quoted CSV folder with a header; returns its rows."""
    out = (output_dir or work_dir(spark, "serving")).rstrip("/")
    ext = _extract(spark, input_dir).select(*EXTRACT_FIELDS)
    write_quoted_csv(ext, f"{out}/extract")
    return ext


def extract_csv_round_trip(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the extract as quoted CSV, then read it back by position."""
    out = (output_dir or work_dir(spark, "serving")).rstrip("/")
    write_quoted_csv(_extract(spark, input_dir).select(*EXTRACT_FIELDS), f"{out}/extract")
    return read_quoted_csv(spark, f"{out}/extract", EXTRACT)


def _stored(spark: SparkSession, df: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    out = (output_dir or work_dir(spark, "serving")).rstrip("/")
    key, clustering = LAYOUT[name]
    store_clustered(df, f"{out}/{name}", key, clustering)
    return spark.read.schema(df.schema).parquet(f"{out}/{name}")


def serving_by_session(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    return _stored(spark, by_session(_extract(spark, input_dir)), "song_info_by_session", output_dir)


def serving_by_user_session(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    return _stored(spark, by_user_session(_extract(spark, input_dir)), "song_info_by_id", output_dir)


def serving_by_title(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    return _stored(spark, by_title(_extract(spark, input_dir)), "song_info_by_title", output_dir)


def load_tables(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Extract CSV plus the three query tables; returns row counts read back."""
    out = (output_dir or work_dir(spark, "serving")).rstrip("/")
    ext = _extract(spark, input_dir)
    write_quoted_csv(ext.select(*EXTRACT_FIELDS), f"{out}/extract")
    stored = spark.read.schema(EXTRACT).option("header", "true").option("quote", '"').option("escape", '"') \
        .csv(f"{out}/extract")
    builders = {"song_info_by_session": by_session, "song_info_by_id": by_user_session,
                "song_info_by_title": by_title}
    for name, build in builders.items():
        key, clustering = LAYOUT[name]
        store_clustered(build(ext), f"{out}/{name}", key, clustering)
    counts = table_counts(spark, {name: f"{out}/{name}" for name in builders})
    extract_count = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("extract").alias("table_name"), "row_count")
    return extract_count.unionByName(counts)


def clustered_session_store(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                            buckets: int | None = None, table: str = "song_info_by_session") -> DataFrame:
    """The by-session table bucketed by session_id and sorted by item.

    By default there are about a million rows in a bucket, and 16 to 10,000 buckets.
    """
    out = (output_dir or work_dir(spark, "serving")).rstrip("/")
    df = by_session(_extract(spark, input_dir))
    if buckets is None:
        df = stage(df, "by-session")
        buckets = min(10_000, max(16, df.count() // 1_000_000))
    return write_bucketed(df, table, f"{out}/{table}_bucketed", ["session_id"], ["itemInSession"], buckets)


def song_at_session_item(spark: SparkSession, input_dir: str, session_id: int | None = None,
                         item: int | None = None) -> DataFrame:
    ext = _extract(spark, input_dir)
    if session_id is None or item is None:
        keys = first_record_keys(ext)
        session_id, item = keys["session_id"], keys["item"]
    return song_at(by_session(ext), session_id, item)


def user_session_playlist(spark: SparkSession, input_dir: str, session_id: int | None = None,
                          user_id: int | None = None) -> DataFrame:
    ext = _extract(spark, input_dir)
    if session_id is None or user_id is None:
        keys = first_record_keys(ext)
        session_id, user_id = keys["session_id"], keys["user_id"]
    return playlist(by_user_session(ext), session_id, user_id)


def song_listeners(spark: SparkSession, input_dir: str, title: str | None = None) -> DataFrame:
    ext = _extract(spark, input_dir)
    if title is None:
        title = first_record_keys(ext)["title"]
    return listeners(by_title(ext), title)


# Expected-result SQL (DuckDB dialect, tables as views under their input names).
# A CSV line is split with a quoted-field pattern; quotes are then removed and
# doubled quotes undone.

_EXTRACT_CTE = r"""
WITH raw AS (
  SELECT file_path, line_no,
         list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
                        lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
  FROM activity_csv_lines WHERE line_no > 1),
ext AS (
  SELECT file_path, line_no, v[1] AS artist, v[3] AS firstName, v[4] AS gender, v[5] AS itemInSession,
         v[6] AS lastName, v[7] AS length, v[8] AS level, v[9] AS location, v[13] AS sessionId,
         v[14] AS song, v[17] AS userId
  FROM raw WHERE v[1] <> ''),
first_rec AS (SELECT * FROM ext ORDER BY file_path, line_no LIMIT 1),
by_session AS (
  SELECT CAST(sessionId AS INT) AS session_id, CAST(itemInSession AS INT) AS itemInSession,
         artist AS artist_name, song AS song_title, CAST(length AS FLOAT) AS length
  FROM ext
  QUALIFY row_number() OVER (PARTITION BY CAST(sessionId AS INT), CAST(itemInSession AS INT)
                             ORDER BY file_path DESC, line_no DESC) = 1),
by_user_session AS (
  SELECT CAST(sessionId AS INT) AS session_id, CAST(userId AS INT) AS user_id,
         CAST(itemInSession AS INT) AS itemInSession, artist AS artist_name, song AS song_title,
         firstName AS first_name, lastName AS last_name, CAST(length AS FLOAT) AS length
  FROM ext
  QUALIFY row_number() OVER (PARTITION BY CAST(sessionId AS INT), CAST(userId AS INT), CAST(itemInSession AS INT)
                             ORDER BY file_path DESC, line_no DESC) = 1),
by_title AS (
  SELECT song AS song_title, CAST(userId AS INT) AS user_id, firstName AS first_name, lastName AS last_name
  FROM ext
  QUALIFY row_number() OVER (PARTITION BY song, CAST(userId AS INT) ORDER BY file_path DESC, line_no DESC) = 1)
"""

SERVING_EXTRACT_SQL = _EXTRACT_CTE + """
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId FROM ext
"""
SERVING_BY_SESSION_SQL = _EXTRACT_CTE + "SELECT * FROM by_session"
SERVING_BY_USER_SESSION_SQL = _EXTRACT_CTE + "SELECT * FROM by_user_session"
SERVING_BY_TITLE_SQL = _EXTRACT_CTE + "SELECT * FROM by_title"
SONG_AT_SESSION_ITEM_SQL = _EXTRACT_CTE + """
SELECT artist_name, song_title, by_session.length FROM by_session, first_rec
WHERE session_id = CAST(first_rec.sessionId AS INT) AND by_session.itemInSession = CAST(first_rec.itemInSession AS INT)
"""
USER_SESSION_PLAYLIST_SQL = _EXTRACT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY b.itemInSession) AS INT) AS position, b.itemInSession AS item_in_session,
       artist_name, song_title, first_name, last_name
FROM by_user_session b, first_rec
WHERE b.session_id = CAST(first_rec.sessionId AS INT) AND b.user_id = CAST(first_rec.userId AS INT)
"""
SONG_LISTENERS_SQL = _EXTRACT_CTE + """
SELECT user_id, first_name, last_name FROM by_title, first_rec WHERE song_title = first_rec.song
"""
