"""Answering listening questions from stored tables.

Each table lies in folders by a hash of its partition key.  A lookup knows the
folder of its key, so it reads that one alone, and within it only the sorted
row groups that can hold the key.  A heavy key spreads over several files of
its folder, so no single task has to write or read all of it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.keys import dense_ids, stage
from cadenza.plans import serving
from cadenza.sources.tables import read_input

ANSWERS = ("question int, position int, artist_name string, song_title string, length float, first_name string, "
           "last_name string, user_id int")
FOLDER = "folder"


def _folder(keys: list[Column], folders: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(folders)).cast("int")


def folders_for(rows: int, rows_per_folder: int = 1_000_000) -> int:
    """How many folders keep a table's folders near ``rows_per_folder`` rows; from 8 to 10,000."""
    return min(10_000, max(8, rows // rows_per_folder))


class StoredTable:
    """A managed table in folders by partition key, sorted by key and clustering columns within each file."""

    def __init__(self, df: DataFrame, name: str, partition_key: list[str], clustering: list[str], folders: int):
        self.spark, self.name, self.keys, self.folders = df.sparkSession, name, partition_key, folders
        self.types = dict(df.dtypes)
        rows = df.withColumn(FOLDER, _folder([F.col(k) for k in partition_key], folders))
        (rows.hint("rebalance", FOLDER).sortWithinPartitions(FOLDER, *partition_key, *clustering)
         .write.format("parquet").partitionBy(FOLDER).saveAsTable(name))

    def rows(self) -> DataFrame:
        return self.spark.table(self.name).drop(FOLDER)

    def rows_of(self, *key) -> DataFrame:
        """The rows of one partition key; a key with a NULL has none."""
        values = [F.lit(v).cast(self.types[k]) for k, v in zip(self.keys, key)]
        # Worked out here, so that the plan names the one folder to read.
        folder = self.spark.range(1).select(_folder(values, self.folders)).first()[0]
        found = self.spark.table(self.name).where(F.col(FOLDER) == folder)
        for name, value in zip(self.keys, values):
            found = found.where(F.col(name) == value)
        return found.drop(FOLDER)

    def drop(self) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")


def store_tables(spark: SparkSession, csv_lines: DataFrame) -> dict[str, StoredTable]:
    """Store the three query tables under new names; the CSV lines are parsed once."""
    extract = stage(serving.extract_with_order(csv_lines), "play-extract")
    folders, run = folders_for(extract.count()), uuid.uuid4().hex
    builders = {"song_info_by_session": serving.by_session, "song_info_by_id": serving.by_user_session,
                "song_info_by_title": serving.by_title}
    return {name: StoredTable(build(extract), f"{name}_{run}", *serving.LAYOUT[name], folders) for name, build in builders.items()}


def default_keys(tables: dict[str, StoredTable]) -> tuple[tuple, tuple, tuple]:
    """The first (session, item), the (session, user) with most songs, and the title with most users."""
    first = tables["song_info_by_session"].rows().agg(F.min(F.struct("session_id", "itemInSession")).alias("k")).first()["k"]

    def largest(name: str) -> tuple:
        keys = tables[name].keys
        top = tables[name].rows().dropna(subset=keys).groupBy(*keys).count().orderBy(F.desc("count"), *keys).first()
        return tuple(top[k] for k in keys) if top else (None,) * len(keys)

    return tuple(first) if first else (None, None), largest("song_info_by_id"), largest("song_info_by_title")


def answer(tables: dict[str, StoredTable], song_key: tuple, playlist_key: tuple, title: str | None) -> DataFrame:
    """The song at (session, item), the songs of (session, user) in order, and the users of a title by id."""
    spark = tables["song_info_by_session"].spark
    song = tables["song_info_by_session"].rows_of(song_key[0]).where(F.col("itemInSession") == F.lit(song_key[1]))
    parts = [song.select(F.lit(1).alias("question"), F.lit(1).alias("position"), "artist_name", "song_title", "length")]
    ordered = [(2, tables["song_info_by_id"].rows_of(*playlist_key), "itemInSession", ["artist_name", "song_title", "first_name", "last_name"]),
               (3, tables["song_info_by_title"].rows_of(title), "user_id", ["first_name", "last_name", "user_id"])]
    for question, found, order, columns in ordered:
        # Numbered without gathering the many listeners of one title.
        numbered = dense_ids(found.repartitionByRange(order).sortWithinPartitions(order), "position")
        parts.append(numbered.select(F.lit(question).alias("question"), F.col("position").cast("int"), *columns))
    out = spark.createDataFrame([], ANSWERS)
    for part in parts:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def serving_stored_lookups(spark: SparkSession, input_dir: str, session_id: int | None = None, item: int | None = None,
                           playlist_session: int | None = None, user_id: int | None = None, title: str | None = None) -> DataFrame:
    """Store the three query tables, answer three questions from them alone, and drop them.

    Which song was played at an item of a session?  Which songs did a user hear in a
    session?  Who listened to a title?  Keys that are not given come from the tables.
    """
    tables = store_tables(spark, read_input(spark, input_dir, "activity_csv_lines"))
    try:
        song_key, playlist_key, title_key = default_keys(tables)
        song_key = song_key if session_id is None or item is None else (session_id, item)
        playlist_key = playlist_key if playlist_session is None or user_id is None else (playlist_session, user_id)
        # The answers are stored before the tables go.
        return stage(answer(tables, song_key, playlist_key, title_key[0] if title is None else title), "answers")
    finally:
        for table in tables.values():
            table.drop()


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

SERVING_STORED_LOOKUPS_SQL = serving._EXTRACT_CTE + """,
song_key AS (SELECT session_id, itemInSession FROM by_session ORDER BY 1, 2 LIMIT 1),
playlist_key AS (SELECT session_id, user_id FROM by_user_session GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 1),
title_key AS (SELECT song_title FROM by_title GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT 1, 1, artist_name, song_title, length, NULL, NULL, NULL FROM by_session JOIN song_key USING (session_id, itemInSession)
UNION ALL
SELECT 2, CAST(row_number() OVER (ORDER BY itemInSession) AS INT), artist_name, song_title, NULL, first_name, last_name, NULL
FROM by_user_session JOIN playlist_key USING (session_id, user_id)
UNION ALL
SELECT 3, CAST(row_number() OVER (ORDER BY user_id) AS INT), NULL, NULL, NULL, first_name, last_name, user_id
FROM by_title JOIN title_key USING (song_title)
"""
