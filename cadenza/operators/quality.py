"""Data-quality checks: required columns, NULL reports and key audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class NullConstraintError(ValueError):
    """A required column holds NULL; the load is refused before writing."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: rows, and one NULL count per column (a single scan)."""
    return df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])


def require_not_null(df: DataFrame, columns: Sequence[str], what: str = "rows") -> None:
    """Raise ``NullConstraintError`` when any of ``columns`` holds NULL."""
    row = null_counts(df, columns).first()
    bad = {c: row[c] for c in columns if row[c]}
    if bad:
        raise NullConstraintError(f"{what}: NULL in required columns {bad}")


def null_report(scopes: dict[str, DataFrame], columns: Sequence[str]) -> DataFrame:
    """One row per (scope, column): null_count and scope_rows."""
    parts = []
    for scope, df in scopes.items():
        wide = null_counts(df, columns)
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        parts.append(wide.selectExpr(f"'{scope}' AS scope", f"stack({len(columns)}, {stack}) AS (column_name, null_count)",
                                     "_rows AS scope_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("scope", "column_name", F.col("null_count").cast("bigint"), F.col("scope_rows").cast("bigint"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row count of key values that occur more than once."""
    return (df.groupBy(*keys).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violations")))


def orphan_references(fact: DataFrame, fk: str, dim: DataFrame, pk: str) -> DataFrame:
    """One-row count of fact rows whose non-NULL ``fk`` has no equal ``pk``.

    The fact is counted per key before the join, so only distinct keys are moved.
    """
    keys = dim.select(F.col(pk).alias(fk)).distinct()
    counts = fact.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.join(keys, fk, "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("violations"))
