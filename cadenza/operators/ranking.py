"""Top-k per group with unshared ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(counts: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order``; ranks 1..k never tie.

    ``counts`` is already aggregated (one row per group and item), so each
    window partition holds the distinct items of one group, not its raw rows.
    Spark plans this as a group-limited window: rows beyond rank ``k`` are
    dropped before the shuffle.
    """
    if not group:
        # A global top-k: every partition keeps its best k, then one merge.
        top = counts.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
