"""CSV records held as text lines, and quoted CSV folders.

The daily CSV export arrives as lines (file_path, line_no, line); line 1 of
each file is its header.  ``from_csv`` parses each line on the executors with
a declared all-text schema: quotes around a field are removed, a doubled quote
becomes one, and an empty field becomes ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def parse_lines(lines: DataFrame, schema: StructType, skip_header: bool = True) -> DataFrame:
    """One row per data line with ``schema``'s text fields plus file_path and
    line_no; missing fields are ''."""
    data = lines.where(F.col("line_no") > 1) if skip_header else lines
    parsed = data.select("file_path", "line_no",
                         F.from_csv(F.col("line"), schema.simpleString(), CSV_OPTIONS).alias("_r"))
    return parsed.select("file_path", "line_no",
                         *[F.coalesce(F.col(f"_r.{f.name}"), F.lit("")).alias(f.name) for f in schema.fields])


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV parts with a header, every field quoted and
    inner quotes doubled; text is written exactly, edge spaces included."""
    (df.write.mode("overwrite")
     .option("header", "true").option("quoteAll", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a quoted CSV folder back by position, all fields as text; an
    empty field reads as ''."""
    df = (spark.read.schema(schema)
          .option("header", "true").option("enforceSchema", "true")
          .option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .option("encoding", "UTF-8").option("mode", "FAILFAST")
          .csv(path))
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name) for f in schema.fields])
