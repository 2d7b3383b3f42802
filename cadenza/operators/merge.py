"""Keyed merge rules: first wins, last wins, and column-wise upserts.

All rules are hash aggregations (``min_by``/``max_by`` over structs), which
Spark combines map-side before the shuffle, so a hot key never has to gather
its rows into one task.  Rows carry an explicit, unique arrival order; the
target of a merge sorts before every batch row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in names]


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str],
          pick) -> DataFrame:
    picked = pick(F.struct(*_cols(values)), F.struct(*_cols(order))).alias("_v")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes first in ``order``.

    NULL values of the chosen row are kept (the struct is never NULL).
    """
    values = values or [c for c in df.columns if c not in keys]
    return _pick(df, keys, order, values, F.min_by)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 values: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of the row that comes last in ``order``."""
    values = values or [c for c in df.columns if c not in keys]
    return _pick(df, keys, order, values, F.max_by)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str]) -> DataFrame:
    """Add the first batch row of every key absent from ``target``; stored
    rows never change.  Applying the same batch twice changes nothing."""
    cols = target.columns
    fresh = first_per_key(batch, keys, order, [c for c in cols if c not in keys])
    fresh = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*cols))


def upsert_rows(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                order: Sequence[str]) -> DataFrame:
    """The last row per key wins whole; target rows sort before the batch."""
    cols = target.columns
    staged = (target.select(*cols, F.lit(0).alias("_src"), *[F.lit(None).cast(batch.schema[o].dataType).alias(o)
                                                              for o in order])
              .unionByName(batch.select(*cols, F.lit(1).alias("_src"), *order)))
    return last_per_key(staged, keys, ["_src", *order], [c for c in cols if c not in keys]).select(*cols)


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   order: Sequence[str], last_cols: Sequence[str],
                   first_ties_smallest: bool = True) -> DataFrame:
    """Column-wise upsert.

    Keys in ``target`` keep their stored values except ``last_cols``, which
    take the value of the key's last batch row.  Keys only in the batch take
    all other columns from their first batch row.  With ``first_ties_smallest``
    a tie in ``order`` is broken by the smallest values (first rows) and the
    greatest values (last rows).
    """
    cols = target.columns
    firsts = [c for c in cols if c not in keys and c not in last_cols]
    if first_ties_smallest:
        first = batch.groupBy(*keys).agg(F.min(F.struct(*_cols(order), *_cols(firsts))).alias("_f"),
                                          F.max(F.struct(*_cols(order), *_cols(last_cols))).alias("_l"))
    else:
        first = batch.groupBy(*keys).agg(F.min_by(F.struct(*_cols(firsts)), F.struct(*_cols(order))).alias("_f"),
                                          F.max_by(F.struct(*_cols(last_cols)), F.struct(*_cols(order))).alias("_l"))
    t = target.withColumn("_in_target", F.lit(True)).alias("t")
    b = first.alias("b")
    joined = t.join(b, list(keys), "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in last_cols:
            out.append(F.when(F.col("b._l").isNotNull(), F.col(f"b._l.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}"))
                       .otherwise(F.col(f"b._f.{c}")).alias(c))
    return joined.select(*out)
