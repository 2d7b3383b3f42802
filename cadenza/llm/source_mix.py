"""Interleaving documents of several sources to target weights.

Each source's documents are cut into blocks of about equal text length.  Time
runs in slots, one block each.  Weights become whole shares of a cycle of slots.
A source with ``share`` of ``cycle`` slots may place its block k (from 0) from
slot ``floor(k * cycle / share)`` on, and has to before slot
``ceil((k + 1) * cycle / share)``.  Every slot goes to the released block with
the earliest deadline.  On one sequence of slots this order meets every
deadline (Pfair scheduling), so after any number of slots t a source has had
less than one block more or less than ``t * share / cycle``, for as long as it
has blocks.

After a cycle every source has had exactly its share, and the same order starts
again.  So only one cycle is ever scheduled, whatever the number of documents,
and the slot of a block follows from its number by one join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.text import with_value
from cadenza.operators.keys import stage
from cadenza.sources.tables import read_input

# Documents without a source form a source of their own under this name.
NO_SOURCE = ""
# Slots scheduled in one go; keeps the arrays that grow slot by slot short.
STRETCH = 500


def source_shares(sizes: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.7,
                  cycle: int = 2 ** 20) -> DataFrame:
    """(source, share) for each source of ``sizes`` (source, n): its slots in a cycle of about ``cycle``.

    Without ``weights`` a source weighs its number of documents to the power
    ``temperature``, which lifts small sources.  A source missing from
    ``weights`` weighs as much as the smallest one named.  Every source has at
    least one slot.
    """
    if weights:
        named = F.create_map(*[F.lit(x) for source, weight in weights.items() for x in (source, float(weight))])
        weight = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(float(min(weights.values()))))
    else:
        weight = F.pow("n", F.lit(temperature))
    weighed = sizes.select("source", weight.alias("weight"))
    total = weighed.agg(F.sum("weight").alias("total"))
    share = F.greatest(F.round(F.col("weight") / F.col("total") * cycle), F.lit(1)).cast("bigint")
    return weighed.crossJoin(F.broadcast(total)).select("source", share.alias("share"))


def fair_cycle(demand: DataFrame) -> DataFrame:
    """(source, turn, slot, share, cycle): the slot of each source's blocks within one cycle.

    ``demand`` has (source, share, blocks), one row per source.  The schedule
    ends after the last slot that ``blocks`` can need, or after the cycle.
    """
    def window(turn: Column, share: Column) -> Column:
        return F.struct(_div(turn * F.col("cycle"), share).alias("release"),
                        _div((turn + 1) * F.col("cycle") + share - 1, share).alias("deadline"),
                        turn.alias("turn"), share.alias("share"))

    def place(state: Column, slot: Column) -> Column:
        """Give ``slot`` to the released block with the earliest deadline; the first source wins ties."""
        due = F.array_min(F.transform(state["next"], lambda x, i: F.when(
            x["release"] <= slot, F.struct(x["deadline"].alias("deadline"), i.alias("i"), x["turn"].alias("turn")))))
        return with_value(due, lambda d: F.struct(
            F.transform(state["next"], lambda x, i: F.when(i == d["i"], window(x["turn"] + 1, x["share"]))
                        .otherwise(x)).alias("next"),
            F.concat(state["placed"], F.array(F.struct(d["i"].alias("i"), d["turn"].alias("turn")))).alias("placed")))

    none = F.array().cast("array<struct<i:int,turn:bigint>>")

    def stretch(state: Column, number: Column) -> Column:
        slots = F.sequence(number * STRETCH, F.least((number + 1) * STRETCH, F.col("slots")) - 1)
        start = F.struct(state["next"].alias("next"), none.alias("placed"))
        return with_value(F.aggregate(slots, start, place), lambda s: F.struct(
            s["next"].alias("next"), F.concat(state["placed"], F.array(s["placed"])).alias("placed")))

    # One row for all sources.
    plan = demand.agg(F.sort_array(F.collect_list(F.struct("source", "share", "blocks"))).alias("sources"),
                      F.sum("share").alias("cycle")).where("cycle IS NOT NULL")
    needed = F.array_max(F.transform("sources", lambda x: F.ceil(x["blocks"] * F.col("cycle") / x["share"])))
    plan = plan.withColumn("slots", F.least(needed, F.col("cycle")))
    start = F.struct(F.transform("sources", lambda x: window(F.lit(0).cast("bigint"), x["share"])).alias("next"),
                     F.array().cast("array<array<struct<i:int,turn:bigint>>>").alias("placed"))
    stretches = F.sequence(F.lit(0).cast("bigint"), _div(F.col("slots") - 1, F.lit(STRETCH)))
    order = F.aggregate(stretches, start, stretch, lambda s: s["placed"])
    placed = (plan.select("sources", "cycle", F.posexplode(order).alias("stretch", "order"))
              .select("sources", "cycle", "stretch", F.posexplode("order").alias("at", "block")))
    source = F.get("sources", F.col("block.i"))
    return placed.select(source["source"].alias("source"), F.col("block.turn").alias("turn"),
                         (F.col("stretch").cast("bigint") * STRETCH + F.col("at")).alias("slot"),
                         source["share"].alias("share"), "cycle")


def _div(a: Column, b: Column) -> Column:
    """Whole-number division."""
    return F.call_function("div", a, b)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_chars: int = 50_000,
                temperature: float = 0.7, buckets: int = 1024, cycle: int = 2 ** 20) -> DataFrame:
    """Add ``block`` and ``slot`` to ``docs``: reading by ``slot`` interleaves the sources to their weights.

    Every row stays, once.  Within a source, rows follow a fixed pseudo-random
    order, and a block is the next ``block_chars`` characters of it (a longer
    document belongs to the block in which it starts).  A source that runs out
    leaves its slots empty; the others keep their pace.  Weights are rounded to
    whole slots of a cycle of about ``cycle``.

    To number the rows of one very large source without sorting them in one
    task, its rows are dealt to ``buckets`` buckets by hash; each bucket counts
    its own characters and starts where the bucket before it ends.

    A NULL source is a source of its own and a NULL text is empty.  Equal rows
    are kept and share a block or follow each other.  ``block`` and ``slot``
    columns of ``docs`` are replaced.  An empty table gives an empty result.
    """
    # Numbered names can't clash with the columns added here, and unused columns are pruned before the shuffle.
    columns = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("block", "slot")}
    order = F.xxhash64("doc_id", "text")
    rows = docs.select(*[F.col(f"`{c}`").alias(name) for c, name in columns.items()],
                       F.coalesce("source", F.lit(NO_SOURCE)).alias("source"), order.alias("order"),
                       F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("chars"))
    rows = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)).cast("int"))
    # At most one row per source and bucket.
    sums = stage(rows.groupBy("source", "bucket").agg(F.sum("chars").alias("sum"), F.count(F.lit(1)).alias("n")),
                 "source-buckets")
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "bucket", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    sizes = sums.groupBy("source").agg(F.sum("n").alias("n"), (F.floor(F.sum("sum") / block_chars) + 1).alias("blocks"))
    demand = source_shares(sizes, weights, temperature, cycle).join(sizes, "source").select("source", "share", "blocks")
    turns = stage(fair_cycle(demand), "fair-cycle")
    shares = turns.where("turn = 0").select("source", "share")

    inside = (Window.partitionBy("source", "bucket").orderBy("order")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (rows.withColumn("inside", F.coalesce(F.sum("chars").over(inside), F.lit(0)))
              .join(starts, ["source", "bucket"]).join(shares, "source")
              .withColumn("block", F.floor((F.col("start") + F.col("inside")) / F.lit(block_chars)))
              .withColumn("turn", F.col("block") % F.col("share")).withColumn("round", _div(F.col("block"), F.col("share"))))
    out = placed.drop("share").join(turns.drop("share"), ["source", "turn"])
    slot = F.col("round") * F.col("cycle") + F.col("slot")
    return out.select(*[F.col(name).alias(c) for c, name in columns.items()], "block", slot.alias("slot"))


def source_mix_schedule(spark: SparkSession, input_dir: str) -> DataFrame:
    """(doc_id, source, block, slot) of every document, interleaved to tempered source weights."""
    docs = read_input(spark, input_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select("doc_id", "source", "block", "slot")
