"""Loading the warehouse as deliveries arrive: JSON events by path, and month after month.

Staging takes each column from a JSON line through an ordered list of paths, and
publishes nothing unless every value fits.  The monthly load appends each
delivery to the stored star, with fact ids that run on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from cadenza.functions.text import folder_of
from cadenza.operators.filters import plays
from cadenza.operators.quality import require_not_null
from cadenza.plans import warehouse
from cadenza.schemas import STAGING_EVENTS, STAGING_SONGS
from cadenza.session import work_dir
from cadenza.sinks import empty_tables, table_counts
from cadenza.sources.json_text import is_one_json_object
from cadenza.sources.tables import read_input

# The key of each staging column in a log event, in column order.
EVENT_PATHS = [f"$['{name}']" for name in STAGING_EVENTS.fieldNames()]
# Holds every 64-bit integer and 18 digits after the point.
EXACT = "decimal(38,18)"
# A failed write leaves no file behind with this way of committing.
ALL_OR_NOTHING = {"mapreduce.fileoutputcommitter.algorithm.version": "1"}


def _fitting(value: Column, json_type: Column, got: Column, kind: DataType, path: str) -> Column:
    """``got``, the JSON value as ``kind``; NULL if missing or null, and a failed job if it does not fit.

    Numbers and truth values can be kept as text, but text is no number.  A number
    must survive the conversion: 1.5 is no integer, and an integer that a double
    would round is refused.
    """
    is_integer = json_type.isin("TINYINT", "SMALLINT", "INT", "BIGINT")
    if isinstance(kind, StringType):
        fits = ~(json_type.startswith("OBJECT") | json_type.startswith("ARRAY"))
    else:
        is_number = is_integer | json_type.isin("FLOAT", "DOUBLE") | json_type.startswith("DECIMAL")
        if isinstance(kind, DoubleType):
            whole = is_integer | json_type.endswith(",0)")
            same = F.try_variant_get(value, "$", "decimal(38,0)") == got.try_cast("decimal(38,0)")
            fits = is_number & (F.abs(got) < F.lit(float("inf"))) & (~whole | same)
        else:
            # An integer that is too large for the column has become NULL.
            fits = F.when(is_integer, got.isNotNull()).otherwise(
                is_number & (F.try_variant_get(value, "$", EXACT) == got.try_cast(EXACT)))
    refused = F.raise_error(F.concat(F.lit(f"value of {path} does not fit {kind.simpleString()}: "), F.to_json(value)))
    missing = json_type.isNull() | (json_type == "VOID")
    return F.when(missing, F.lit(None)).when(F.coalesce(fits, F.lit(False)), got).otherwise(refused)


def events_by_path(lines: DataFrame, paths: Sequence[str] = EVENT_PATHS) -> DataFrame:
    """Typed staging events from JSON ``line``s: the n-th path fills the n-th column.

    Keys match with exact case, in any order; keys without a path are ignored.  A
    line that is not exactly one JSON object fails the job when the rows are read.
    """
    fields = STAGING_EVENTS.fields
    if len(paths) != len(fields):
        raise ValueError(f"{len(fields)} columns need as many paths, not {len(paths)}")
    line = F.col("line")
    checked = F.when(is_one_json_object(line), F.try_parse_json(line)).otherwise(
        F.raise_error(F.concat(F.lit("not one JSON object: "), F.coalesce(F.substring(line, 1, 200), F.lit("NULL")))))
    events = lines.select(checked.alias("event"))
    # The checks name each value several times, so it is read from the line before them.
    read = []
    for i, (f, path) in enumerate(zip(fields, paths)):
        value = F.variant_get("event", path, "variant")
        read += [value.alias(f"value{i}"), F.schema_of_variant(value).alias(f"type{i}"),
                 F.try_variant_get("event", path, f.dataType.simpleString()).alias(f"got{i}")]
    return events.select(*read).select(*[
        _fitting(F.col(f"value{i}"), F.col(f"type{i}"), F.col(f"got{i}"), f.dataType, path).cast(f.dataType).alias(f.name)
        for i, (f, path) in enumerate(zip(fields, paths))])


def stage_events(lines: DataFrame, output_dir: str | None = None, paths: Sequence[str] = EVENT_PATHS) -> DataFrame:
    """Replace ``staging_events`` under ``output_dir`` by the events of ``lines``; it stays empty if any of them is refused."""
    spark = lines.sparkSession
    path = f"{(output_dir or work_dir(spark, 'staging')).rstrip('/')}/staging_events"
    events = events_by_path(lines, paths)
    empty_tables(spark, {path: events})
    events.write.mode("append").options(**ALL_OR_NOTHING).parquet(path)
    return spark.read.schema(STAGING_EVENTS).parquet(path)


def append_deliveries(spark: SparkSession, log: DataFrame, catalog: DataFrame, root: str) -> DataFrame:
    """Reset the star under ``root``, then append ``log`` to it folder by folder.

    Songs and artists are loaded once.  A delivery with a NULL that facts may not
    hold is refused before any of its rows is stored, and fails the job; what
    earlier deliveries appended stays.
    """
    paths = {name: f"{root}/{name}" for name in (
        "staging_events", "staging_songs", "songs", "artists", "users", "time", "songplays")}
    staged, songs = warehouse.staging_events(log), warehouse.staging_songs(catalog)
    empty_tables(spark, {
        paths["staging_events"]: staged, paths["staging_songs"]: songs, paths["songs"]: warehouse.songs(songs),
        paths["artists"]: warehouse.artists(songs), paths["users"]: warehouse.users(staged),
        paths["time"]: warehouse.time_dim(staged), paths["songplays"]: spark.createDataFrame([], warehouse.SONGPLAYS)})
    songs.write.mode("append").parquet(paths["staging_songs"])
    songs = spark.read.schema(STAGING_SONGS).parquet(paths["staging_songs"])
    warehouse.songs(songs).write.mode("append").parquet(paths["songs"])
    warehouse.artists(songs).write.mode("append").parquet(paths["artists"])

    appended = {name: paths[name] for name in ("users", "time", "songplays")}
    stored, report = dict.fromkeys(appended, 0), []
    # One name per delivery.
    for (folder,) in log.select(folder_of("log_file").alias("folder")).distinct().orderBy("folder").collect():
        # The prefix lets the scan skip other deliveries.
        inside = F.col("log_file").startswith(f"{folder}/") if folder else F.lit(True)
        warehouse.staging_events(log.where(inside & (folder_of("log_file") == folder))).write.mode("overwrite").parquet(
            paths["staging_events"])
        events = spark.read.schema(STAGING_EVENTS).parquet(paths["staging_events"])
        require_not_null(plays(events), warehouse.FACT_REQUIRED, f"songplays of delivery {folder!r}")
        first = stored["songplays"]
        warehouse.users(events).write.mode("append").parquet(paths["users"])
        warehouse.time_dim(events).write.mode("append").parquet(paths["time"])
        warehouse.songplays(events, songs, check=False, start=first).write.mode("append").parquet(paths["songplays"])
        # Row counts come from the files' footers.
        now = {r["table_name"]: r["row_count"] for r in table_counts(spark, appended).collect()}
        added = {name: now[name] - stored[name] for name in appended}
        ids = (first, now["songplays"] - 1) if added["songplays"] else (None, None)
        report.append((folder, added["users"], added["time"], added["songplays"], *ids))
        stored = now
    return spark.createDataFrame(report, (
        "log_folder string, users_added bigint, time_added bigint, songplays_added bigint, first_songplay_id bigint, "
        "last_songplay_id bigint"))


def warehouse_monthly_append(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Append the log to an emptied warehouse star, one folder of log files at a time; a row per delivery."""
    root = (output_dir or work_dir(spark, "warehouse-append")).rstrip("/")
    return append_deliveries(spark, read_input(spark, input_dir, "play_log"), read_input(spark, input_dir, "song_catalog"), root)


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

WAREHOUSE_MONTHLY_APPEND_SQL = r"""
WITH rows AS (
  SELECT *, CASE WHEN contains(log_file, '/') THEN regexp_replace(log_file, '/[^/]*$', '') ELSE '' END AS folder FROM play_log),
p AS (SELECT * FROM rows WHERE page = 'NextSong'),
records AS (SELECT title, artist_name, duration, count(*) AS n FROM song_catalog GROUP BY 1, 2, 3),
counts AS (
  SELECT folder, (SELECT count(*) FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM p
                                        WHERE p.folder = f.folder AND userId IS NOT NULL)) AS users_added,
         (SELECT count(DISTINCT ts // 1000) FROM p WHERE p.folder = f.folder) AS time_added,
         (SELECT CAST(coalesce(sum(coalesce(n, 1)), 0) AS BIGINT) FROM p LEFT JOIN records
            ON song = title AND artist = artist_name AND length = duration WHERE p.folder = f.folder) AS facts
  FROM (SELECT DISTINCT folder FROM rows) f),
numbered AS (SELECT *, CAST(sum(facts) OVER (ORDER BY folder) AS BIGINT) AS total FROM counts)
SELECT folder, users_added, time_added, facts, CASE WHEN facts > 0 THEN total - facts END,
       CASE WHEN facts > 0 THEN total - 1 END
FROM numbered
"""
