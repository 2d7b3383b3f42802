"""Row filters of the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.text import user_present

PLAY_PAGE = "NextSong"


def plays(log: DataFrame) -> DataFrame:
    """Song plays: page exactly 'NextSong' (case-sensitive)."""
    return log.where(F.col("page") == PLAY_PAGE)


def known_user_plays(log: DataFrame) -> DataFrame:
    """Plays with a non-NULL user id; an empty id still passes."""
    return plays(log).where(F.col("userId").isNotNull())


def identified_events(log: DataFrame) -> DataFrame:
    """Events of any page whose user id is neither NULL nor empty."""
    return log.where(user_present("userId"))


def in_short(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns``, and in short what else tells rows apart: 128 bits of a SHA-256 of the other ones.

    Whole log rows are several times wider, which counts where repeats are shuffled to
    be found.  Floating-point columns stay as they are, as equal ones may be written differently.
    """
    rest = [(name, kind) for name, kind in rows.dtypes if name not in columns]
    plain = [name for name, kind in rest if kind in ("float", "double")]
    hashed = F.to_json(F.struct(*[name for name, _ in rest if name not in plain]), {"ignoreNullFields": "false"})
    return rows.select(*columns, *plain, F.unhex(F.substring(F.sha2(hashed, 256), 1, 32)).alias("_rest"))


def distinct_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row, exact repeats of whole rows left out."""
    return in_short(rows, *columns).distinct().select(*columns)


def is_play():
    return F.col("page") == PLAY_PAGE
