"""Publishing plays for outside analysts without personal data."""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions import time as T
from cadenza.functions.text import state_of_location, user_present
from cadenza.operators.filters import plays
from cadenza.session import work_dir
from cadenza.sources.tables import read_input


def pseudonym(user: Column, secret: bytes) -> Column:
    """A keyed hash of a user id.

    The key travels inside the function, not as a literal, so it shows up in no
    query plan and no event log.
    """
    def keyed(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.digest(secret, i.encode("utf-8", "surrogatepass"), "sha256").hex())
    return F.pandas_udf(keyed, "string")(user)


IN_GROUP = "gender <=> of_gender AND state <=> of_state"


def released_groups(people: DataFrame, k: int) -> DataFrame:
    """(of_gender, of_state, shown_gender, shown_state) for the pairs that may be released, from ``people`` (userId, gender, state).

    A pair with fewer than ``k`` users hides its state, then a gender with fewer than
    ``k`` among those without a state is hidden too.  What is left without either is
    released only if it has ``k`` users.
    """
    users = F.count_distinct("userId").alias("n")
    pairs = people.groupBy(F.col("gender").alias("of_gender"), F.col("state").alias("of_state")).agg(users).select(
        "of_gender", "of_state", F.when(F.col("n") >= k, F.col("of_state")).alias("shown_state"))
    stateless = people.join(pairs, F.expr(IN_GROUP)).where("shown_state IS NULL").select("userId", "gender").distinct()
    genders = stateless.groupBy(F.col("gender").alias("stateless")).agg(users).select(
        "stateless", F.when(F.col("n") >= k, F.col("stateless")).alias("stateless_shown"))
    hidden = stateless.join(genders, F.expr("gender <=> stateless")).where("stateless_shown IS NULL").agg(users)
    shown_gender = F.when(F.col("shown_state").isNull(), F.col("stateless_shown")).otherwise(F.col("of_gender"))
    # ``hidden`` is one row.
    return pairs.join(genders, F.expr("of_gender <=> stateless"), "left").crossJoin(F.broadcast(hidden)).select(
        "of_gender", "of_state", shown_gender.alias("shown_gender"), "shown_state", "n").where(
        (F.col("n") >= k) | F.col("shown_gender").isNotNull() | F.col("shown_state").isNotNull()).drop("n")


def anonymous_plays(log: DataFrame, secret: bytes, k: int = 5) -> DataFrame:
    """One row per play: a pseudonym, the date, gender and state where at least ``k`` users share them, artist and song."""
    played = plays(log).where(user_present("userId")).select(
        "userId", T.utc_date("ts").alias("play_date"), "gender", state_of_location("location").alias("state"), "artist", "song")
    groups = released_groups(played.select("userId", "gender", "state").distinct(), k)
    return played.join(groups, F.expr(IN_GROUP)).select(
        pseudonym(F.col("userId"), secret).alias("listener"), "play_date", F.col("shown_gender").alias("gender"),
        F.col("shown_state").alias("state"), "artist", "song")


def anonymous_listening_release(spark: SparkSession, input_dir: str, output_dir: str | None = None,
                                secret: bytes | None = None, k: int = 5) -> DataFrame:
    """Write the release to a folder of its own and read it back.

    With the same ``secret`` later releases keep the pseudonyms.  Without one, a
    random secret serves this release only and is forgotten.
    """
    path = f"{(output_dir or work_dir(spark, 'release')).rstrip('/')}/plays"
    release = anonymous_plays(read_input(spark, input_dir, "play_log"), secret or secrets.token_bytes(32), k)
    release.write.mode("overwrite").parquet(path)
    return spark.read.schema(release.schema).parquet(path)
