"""Surrogate keys.

``dense_ids`` numbers rows start, start+1, ... without gaps or repeats and
without a global sort or a single-partition window.  Every row gets
``monotonically_increasing_id`` (partition index in the upper bits, position in
the partition below), which is stored with it.  The per-partition counts become
running offsets, and each row adds its partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.session import work_dir

_LOW_BITS = 33


def stage(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet, with the writer's ``options``, under the shared work folder and read it back.

    Cuts lineage and pins the rows, so later passes see exactly the same data
    even when tasks are retried on other executors.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, 'stage')}/{name}"
    df.write.mode("overwrite").options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def dense_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add ``id_col`` numbering the rows from ``start`` with no gaps.

    The rows are first written with their partition and position, so both
    passes over them see the same numbers however the files are split.  The
    offsets table has one row per written partition, so broadcasting it is
    bounded by the partition count, never by the data.
    """
    with_mid = stage(df.withColumn("_mid", F.monotonically_increasing_id()), f"ids-{id_col}")
    with_mid = with_mid.withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS))
    counts = with_mid.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # A window without partitioning over one row per input partition.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select("_part", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS)
    numbered = with_mid.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(id_col, F.lit(start).cast("bigint") + F.col("_offset") + local) \
        .drop("_mid", "_part", "_offset")


def sparse_ids(df: DataFrame, id_col: str) -> DataFrame:
    """A unique, non-consecutive id per row, taken where the rows are read."""
    return df.withColumn(id_col, F.monotonically_increasing_id())
