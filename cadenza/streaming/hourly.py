"""Plays and listeners per hour, computed as a stream.

State is one counter per (hour, user): a streaming aggregation in update mode
whose changed rows each micro-batch writes to a folder named by the batch id
(overwritten if the batch is re-run after a failure, so never doubled).  The
current count of a key is the one from its latest batch; the hourly result
sums plays and counts users over those keys.  The watermark drops state of
hours that can no longer change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.filters import is_play
from cadenza.streaming.log_stream import EVENT_TIME, distinct_rows, read_log_stream, run_to_end, start_stream


def start_hourly(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 8, available_now: bool = True, partitions: int | None = None):
    plays = distinct_rows(read_log_stream(spark, source_dir, files_per_batch).where(is_play()), "userId")
    per_user = (plays.groupBy(F.window(EVENT_TIME, "1 hour").alias("w"), F.col("userId"))
                .agg(F.count(F.lit(1)).alias("plays")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("w.start").alias("window_start"), "userId", "plays")
         .write.mode("overwrite").parquet(f"{sink_dir}/batch={batch_id:08d}"))

    writer = (per_user.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    return start_stream(spark, writer, available_now, partitions)


def read_hourly(spark: SparkSession, sink_dir: str) -> DataFrame:
    updates = spark.read.parquet(sink_dir)
    current = (updates.groupBy("window_start", "userId")
               .agg(F.max_by("plays", "batch").alias("plays")))
    return (current.groupBy("window_start")
            .agg(F.sum("plays").cast("bigint").alias("plays"), F.count("userId").alias("listeners")))


def plays_per_hour(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                   files_per_batch: int = 8, partitions: int | None = None) -> DataFrame:
    run_to_end(start_hourly(spark, source_dir, sink_dir, checkpoint_dir, files_per_batch, partitions=partitions))
    return read_hourly(spark, sink_dir)
