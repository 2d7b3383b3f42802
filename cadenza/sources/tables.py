"""Parquet inputs read with declared schemas.

An input folder holds one ``<name>.parquet`` per input table.  The scans are
plain Parquet relations, so Catalyst pushes filters and column pruning into
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.schemas import INPUT_SCHEMAS


def input_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` under folder ``base`` with its declared schema."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(input_path(base, name))


def read_inputs(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, base, n) for n in names]
