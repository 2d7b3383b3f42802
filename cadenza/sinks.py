"""Written tables: existence checks, row counts and catalog registration.

Loaders write Parquet folders; ``register_tables`` exposes them as external
tables of one database, so the star can be queried with Spark SQL
(``SELECT ... FROM keyed.songplays``).  Re-registering replaces only external
table definitions (their files are untouched); a managed table of the same
name is never dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def ensure_replaceable(spark: SparkSession, table: str) -> None:
    """Refuse to replace a catalog table unless it is an external table (one
    whose files live at a path the writer names); a managed table's data
    belongs to whoever created it."""
    if spark.catalog.tableExists(table):
        kind = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Type'").first()
        if kind is None or kind["data_type"].upper() != "EXTERNAL":
            raise ValueError(f"{table} exists and is not an external table; not replacing it")


def register_tables(spark: SparkSession, database: str, paths: dict[str, str]) -> list[str]:
    """Create ``database`` if needed and one external Parquet table per
    written folder, replacing earlier definitions of those tables."""
    db = _ident(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    names = []
    for table, path in paths.items():
        t = f"{db}.{_ident(table)}"
        if spark.catalog.tableExists(f"{database}.{table}"):
            ensure_replaceable(spark, f"{database}.{table}")
            spark.sql(f"DROP TABLE {t}")
        schema = spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        escaped = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {t} ({columns}) USING parquet LOCATION '{escaped}'")
        names.append(f"{database}.{table}")
    return names


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


@contextmanager
def many_open_files(spark: SparkSession, folders: int = 4) -> Iterator[None]:
    """Let a write task keep the files of a few folders open at once, instead of first sorting its rows by folder."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    spark.conf.set(key, str(folders))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def empty_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Replace the table at each path by an empty one with the columns of its frame, which is not run."""
    for path, df in tables.items():
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """table_name and row_count of each written Parquet folder, read back."""
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jdbc_options(url: str, table: str, batch_size: int = 10_000, partitions: int = 8,
                 isolation: str = "READ_COMMITTED", extra: dict[str, str] | None = None) -> dict[str, str]:
    """Writer options for a parallel, batched JDBC insert: ``partitions``
    concurrent connections, each sending ``batch_size`` rows per round trip."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size), "numPartitions": str(partitions),
            "isolationLevel": isolation}
    opts.update(extra or {})
    return opts


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10_000,
               partitions: int = 8, extra: dict[str, str] | None = None) -> None:
    """Insert the rows of ``df`` into a relational table in parallel batches.

    At most ``partitions`` tasks write at once (Spark coalesces to that many
    connections), each committing its batch of inserts; the database's own
    keys and constraints still apply.  Credentials and the driver class go in
    ``extra`` (``user``, ``password``, ``driver``)."""
    (df.write.format("jdbc").mode(mode)
     .options(**jdbc_options(url, table, batch_size, partitions, extra=extra)).save())
