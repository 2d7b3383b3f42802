"""Batch-wise and resumable loading of the log into the keyed star.

Every batch writes its rows into folders of its own (``.../batch=NNNNN``) and
then a commit record; readers only see committed batches.  A batch that fails
is simply run again: its folders are overwritten, never appended twice.  The
plan of which files form which batch is stored at the first run and kept, so a
resumed run (even after new files arrived) never renumbers committed batches.

Users carry the ordering keys of their current values (the earliest play that
gave the name, the latest play that gave the level), so a late row arriving
in a later file still lands where a one-shot load would put it.  Hence any
split of the files into consecutive batches gives the same final tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cadenza.operators.filters import is_play, plays
from cadenza.operators.keys import dense_ids, stage
from cadenza.operators.merge import last_per_key
from cadenza.operators.partitions import is_written
from cadenza.plans import keyed
from cadenza.schemas import PLAY_LOG
from cadenza.session import work_dir
from cadenza.sinks import path_exists
from cadenza.sources.files import log_files_per_batch
from cadenza.sources.tables import read_input

# After so many batches the users are stored whole, so that readers have few changes to merge.
WHOLE_USERS_EVERY = 16
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
RESTART_COMMITS = "log_file string, plays bigint, run string"
RESTART_FACT_COLUMNS = ["log_file", "ts", "userId", "level", "sessionId", "location", "userAgent", "song",
                        "artist", "length"]


def _batch_path(root: str, table: str, batch: int) -> str:
    return f"{root}/{table}/batch={batch:05d}"


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    path = f"{root}/_commits"
    if not is_written(spark, path):
        return []
    return sorted(r.batch for r in spark.read.parquet(path).select("batch").distinct().collect())


def committed_fact_rows(spark: SparkSession, root: str, before: int) -> int:
    """Fact rows of the committed batches numbered below ``before``, from the
    commit records (one small row per batch), so ids continue without
    rereading earlier facts."""
    path = f"{root}/_commits"
    if not is_written(spark, path):
        return 0
    total = (spark.read.parquet(path).where(F.col("batch") < before).dropDuplicates(["batch"])
             .agg(F.sum("fact_rows")).first()[0])
    return int(total or 0)


def _read_batches(spark: SparkSession, root: str, table: str, batches: Sequence[int], like: DataFrame) -> DataFrame:
    paths = [_batch_path(root, table, b) for b in batches]
    if not paths:
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(*paths)


def prior_users(prior: DataFrame) -> DataFrame:
    """The stored users with empty ordering keys (older than any play)."""
    first_t = "struct<ts:bigint,first_name:string,last_name:string,gender:string>"
    return prior.select(*USER_COLUMNS, F.lit(True).alias("_stored"), F.lit(None).cast(first_t).alias("_first"),
                        F.lit(None).cast("struct<ts:bigint,level:string>").alias("_last"))


def merge_users(current: DataFrame, batch_plays: DataFrame) -> DataFrame:
    """Order-independent upsert of one batch of plays into the users state."""
    b = (batch_plays.select(F.col("userId").try_cast("bigint").alias("user_id"), "ts",
                            F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
                            "gender", "level")
         .where(F.col("user_id").isNotNull())
         .groupBy("user_id")
         .agg(F.min(F.struct("ts", "first_name", "last_name", "gender")).alias("_bf"),
              F.max(F.struct("ts", "level")).alias("_bl")))
    j = current.alias("c").join(b.alias("b"), "user_id", "full_outer")
    stored = F.coalesce(F.col("c._stored"), F.lit(False))
    first = F.when(F.col("c._first").isNull(), F.col("b._bf")).when(F.col("b._bf").isNull(), F.col("c._first")) \
        .otherwise(F.least(F.col("c._first"), F.col("b._bf")))
    last = F.when(F.col("c._last").isNull(), F.col("b._bl")).when(F.col("b._bl").isNull(), F.col("c._last")) \
        .otherwise(F.greatest(F.col("c._last"), F.col("b._bl")))
    return j.select(
        "user_id",
        F.when(stored, F.col("c.first_name")).otherwise(first.getField("first_name")).alias("first_name"),
        F.when(stored, F.col("c.last_name")).otherwise(first.getField("last_name")).alias("last_name"),
        F.when(stored, F.col("c.gender")).otherwise(first.getField("gender")).alias("gender"),
        F.when(last.isNotNull(), last.getField("level")).otherwise(F.col("c.level")).alias("level"),
        stored.alias("_stored"), first.alias("_first"), last.alias("_last"))


def current_users(spark: SparkSession, root: str, done: Sequence[int]) -> DataFrame:
    """The users after the committed batches ``done``, with their ordering keys.

    A batch stores only the users that it changed.  The newest version of each user
    wins over those of earlier batches and of the last whole copy.
    """
    whole = [b for b in done if (b + 1) % WHOLE_USERS_EVERY == 0]
    base = _batch_path(root, "users_whole", whole[-1]) if whole else f"{root}/users_start"
    users = spark.read.parquet(base)
    later = [b for b in done if not whole or b > whole[-1]]
    if not later:
        return users
    versions = users.withColumn("_version", F.lit(-1))
    for batch in later:
        changed = spark.read.schema(users.schema).parquet(_batch_path(root, "users", batch))
        versions = versions.unionByName(changed.withColumn("_version", F.lit(batch)))
    return last_per_key(versions, ["user_id"], ["_version"], users.columns[1:])


def _number_files(files: DataFrame, files_per_batch: int, first_batch: int) -> DataFrame:
    # The numbering window runs over one row per file name.
    position = F.row_number().over(Window.orderBy("log_file")) - 1
    return files.select("log_file", (F.floor(position / files_per_batch) + first_batch).cast("int").alias("batch"))


def file_batches(log: DataFrame, files_per_batch: int, root: str) -> tuple[DataFrame, int]:
    """(log_file, batch) and the number of batches.

    The first run cuts the log files, in ascending name order, into
    consecutive batches of ``files_per_batch`` and stores that plan under
    ``root``.  Later runs keep it, so committed batch numbers always mean the
    same files; files the plan has not seen become new batches after it.
    """
    spark = log.sparkSession
    plan_path = f"{root}/_plan"
    files = log.select("log_file").distinct()
    if not is_written(spark, plan_path):
        stage(_number_files(files, files_per_batch, 0), "log-file-batches").write.mode("overwrite").parquet(plan_path)
    else:
        planned = spark.read.parquet(plan_path)
        last = planned.agg(F.max("batch")).first()[0]
        unseen = stage(_number_files(files.join(planned.select("log_file"), "log_file", "left_anti"),
                                     files_per_batch, (last if last is not None else -1) + 1), "log-file-new")
        if unseen.limit(1).count():
            unseen.write.mode("append").parquet(plan_path)
    mapping = spark.read.parquet(plan_path)
    last = mapping.agg(F.max("batch")).first()[0]
    return mapping, (last + 1 if last is not None else 0)


def rows_of_batch(log: DataFrame, mapping: DataFrame, number: int) -> DataFrame:
    """The log rows of one batch's files.

    A batch is a run of file names, so its first and last name let the scan skip
    everything outside them.
    """
    files = mapping.where(F.col("batch") == number).select("log_file")
    first, last = files.agg(F.min("log_file"), F.max("log_file")).first()
    # At most files_per_batch names: a broadcast bounded by the batch size.
    return log.where(F.col("log_file").between(first, last)).join(F.broadcast(files), "log_file", "left_semi")


def load_incremental(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Apply the log to the keyed star batch by batch, committing after each.

    Without ``files_per_batch`` the size of the log decides (``log_files_per_batch``).

    Songs and artists are loaded first (keyed rules), users start from the
    prior users dimension, time and songplays start empty.  Batches already
    committed in ``output_dir`` are skipped, so a stopped run resumes.
    Returns table_name and row_count for time, users and songplays.
    """
    root = (output_dir or work_dir(spark, "incremental")).rstrip("/")
    log = read_input(spark, input_dir, "play_log")
    catalog = read_input(spark, input_dir, "song_catalog")
    for name, build in (("songs", keyed.songs), ("artists", keyed.artists)):
        if not is_written(spark, f"{root}/{name}"):
            build(catalog).write.mode("overwrite").parquet(f"{root}/{name}")
    songs = spark.read.parquet(f"{root}/songs")
    artists = spark.read.parquet(f"{root}/artists")
    lookup = keyed.song_lookup(songs, artists)
    time_like = keyed.time_dim(log.limit(0))

    done = committed_batches(spark, root)
    if not is_written(spark, f"{root}/users_start"):
        prior_users(read_input(spark, input_dir, "user_dim_prior")).write.mode("overwrite").parquet(f"{root}/users_start")
    mapping, batches = file_batches(log, files_per_batch or log_files_per_batch(log), root)
    for number in range(batches):
        if number in done:
            continue
        batch_plays = plays(rows_of_batch(log, mapping, number))
        # Earlier instants can only collide within this batch's time range; the
        # range filter lets Parquet statistics skip the files of other periods.
        lo, hi = batch_plays.agg(F.min("ts"), F.max("ts")).first()
        seen = _read_batches(spark, root, "time", [b for b in done if b < number], time_like)
        if lo is not None:
            seen = seen.where(F.col("start_time").between(float(lo), float(hi)))
        new_time = keyed.time_dim(batch_plays).join(seen.select("start_time"), "start_time", "left_anti")
        new_time.write.mode("overwrite").parquet(_batch_path(root, "time", number))
        earlier = [b for b in done if b < number]
        playing = batch_plays.select(F.col("userId").try_cast("bigint").alias("user_id")).distinct()
        changed = merge_users(current_users(spark, root, earlier).join(playing, "user_id", "left_semi"), batch_plays)
        changed.write.mode("overwrite").parquet(_batch_path(root, "users", number))
        if (number + 1) % WHOLE_USERS_EVERY == 0:
            stored = spark.read.schema(changed.schema).parquet(_batch_path(root, "users", number))
            others = current_users(spark, root, earlier).join(stored.select("user_id"), "user_id", "left_anti")
            others.unionByName(stored).write.mode("overwrite").parquet(_batch_path(root, "users_whole", number))
        so_far = committed_fact_rows(spark, root, number)
        p = batch_plays.select("ts", "userId", "level", "sessionId", "location", "userAgent", "song", "artist",
                               "length")
        numbered = dense_ids(p, "songtable_id", start=so_far + 1)
        fact = keyed.resolve_plays(numbered, lookup).select(
            "songtable_id", F.col("ts").cast("double").alias("timestamp"), F.col("userId").alias("user_id"),
            "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
            F.col("userAgent").alias("user_agent"))
        fact.write.mode("overwrite").parquet(_batch_path(root, "songplays", number))
        fact_rows = spark.read.parquet(_batch_path(root, "songplays", number)).count()
        spark.createDataFrame([(number, fact_rows)], "batch int, fact_rows bigint") \
            .write.mode("append").parquet(f"{root}/_commits")
        done.append(number)
    return star_counts(spark, root)


def star_counts(spark: SparkSession, root: str) -> DataFrame:
    done = committed_batches(spark, root)
    if not done:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [
        spark.read.parquet(*[_batch_path(root, "time", b) for b in done]).select(F.lit("time").alias("table_name")),
        current_users(spark, root, done).select(F.lit("users").alias("table_name")),
        spark.read.parquet(*[_batch_path(root, "songplays", b) for b in done])
        .select(F.lit("songplays").alias("table_name")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


def final_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The committed time, users and songplays tables (users without their
    ordering keys)."""
    done = committed_batches(spark, root)
    return {
        "time": spark.read.parquet(*[_batch_path(root, "time", b) for b in done]),
        "users": current_users(spark, root, done).select(*USER_COLUMNS),
        "songplays": spark.read.parquet(*[_batch_path(root, "songplays", b) for b in done]),
    }


# ---------------------------------------------------------------- restart


def resume_load(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                run_id: str | None = None) -> DataFrame:
    """Load every log file that neither the input ledger nor an earlier resume
    has committed: append its plays to the fact table and record a commit.

    Returns one row per file loaded (log_file, plays); a second run right
    after loads nothing and returns no rows.
    """
    import uuid
    root = (output_dir or work_dir(spark, "restart")).rstrip("/")
    run = run_id or uuid.uuid4().hex
    log = read_input(spark, input_dir, "play_log")
    ledger = read_input(spark, input_dir, "load_commits").where(F.col("committed_at").isNotNull()) \
        .select("log_file")
    ledger = ledger.unionByName(_restart_commits(spark, root).select("log_file"))
    pending = log.select("log_file").distinct().join(ledger.distinct(), "log_file", "left_anti")
    rows = log.join(pending, "log_file", "left_semi")
    plays(rows).select(*RESTART_FACT_COLUMNS).write.mode("overwrite").parquet(f"{root}/songplays/run={run}")
    per_file = rows.groupBy("log_file").agg(F.count_if(is_play()).alias("plays"))
    per_file.write.mode("overwrite").parquet(f"{root}/commits/run={run}")
    return spark.read.parquet(f"{root}/commits/run={run}").select("log_file", "plays")


def _restart_commits(spark: SparkSession, root: str) -> DataFrame:
    """The commits of earlier restart runs.

    A run's commits become visible together, when its write is complete; a run that
    stopped before that leaves a folder without data files.
    """
    if not path_exists(spark, f"{root}/commits"):
        return spark.createDataFrame([], RESTART_COMMITS)
    return spark.read.schema(RESTART_COMMITS).parquet(f"{root}/commits")


def committed_restart_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows of restart runs that recorded their commits.  A run that
    stopped between writing facts and recording commits left rows no commit
    covers; its files will be loaded again by the next run, so those rows are
    not part of the table."""
    runs = _restart_commits(spark, root).select("run").distinct()
    schema = StructType([PLAY_LOG[c] for c in RESTART_FACT_COLUMNS] + [StructField("run", StringType())])
    facts = spark.read.schema(schema).parquet(f"{root}/songplays")
    return facts.join(F.broadcast(runs), "run", "left_semi").select(*RESTART_FACT_COLUMNS)


def incremental_log_load(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    return load_incremental(spark, input_dir, output_dir)


def restart_after_stop(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    return resume_load(spark, input_dir, output_dir)


# Expected-result SQL (DuckDB dialect, tables as views under their input names).

INCREMENTAL_LOG_LOAD_SQL = """
SELECT 'time' AS table_name, count(DISTINCT ts) AS row_count FROM play_log WHERE page = 'NextSong'
UNION ALL
SELECT 'users', count(*) FROM (
  SELECT user_id FROM user_dim_prior
  UNION SELECT TRY_CAST(userId AS BIGINT) FROM play_log
        WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
UNION ALL
SELECT 'songplays', count(*) FROM play_log WHERE page = 'NextSong'
"""

RESTART_AFTER_STOP_SQL = """
SELECT log_file, count(*) FILTER (WHERE page = 'NextSong') AS plays FROM play_log
WHERE log_file NOT IN (SELECT log_file FROM load_commits WHERE committed_at IS NOT NULL)
GROUP BY 1
"""
