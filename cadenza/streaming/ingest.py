"""Stream the log into a fact table of distinct plays, exactly once.

Repeated events are dropped with watermark-bounded de-duplication, plays are
appended by the Parquet file sink, whose commit log makes every micro-batch
land exactly once: a restart from the checkpoint neither loses nor doubles
rows, and readers of the table only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.filters import is_play
from cadenza.streaming.log_stream import distinct_rows, read_log_stream, run_to_end, start_stream

FACT_COLUMNS = ["ts", "userId", "sessionId", "itemInSession", "artist", "song", "length", "level", "log_file"]


def start_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 8, available_now: bool = True, partitions: int | None = None):
    plays = distinct_rows(read_log_stream(spark, source_dir, files_per_batch).where(is_play()), *FACT_COLUMNS)
    writer = (plays.select(*FACT_COLUMNS).writeStream.format("parquet").outputMode("append")
              .option("path", table_dir).option("checkpointLocation", checkpoint_dir))
    return start_stream(spark, writer, available_now, partitions)


def ingest_plays(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 8, partitions: int | None = None) -> DataFrame:
    """Process every file available now, then return the fact table."""
    run_to_end(start_ingest(spark, source_dir, table_dir, checkpoint_dir, files_per_batch, partitions=partitions))
    return read_fact(spark, table_dir)


def read_fact(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(table_dir).select(*FACT_COLUMNS)
