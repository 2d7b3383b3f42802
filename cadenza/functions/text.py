"""Text rules: exact-match keys, normalised keys and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# A decimal number, with no words (NaN, Infinity) and no type suffix.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_key(col) -> Column:
    """Case-folded text with edge white space removed and inner runs of white
    space collapsed to one space.

    Upper-casing first expands ligatures and variant letters as full case
    folding does.  The dotless i, which folding keeps apart from i, steps aside
    meanwhile, and the final sigma becomes a plain one.
    """
    upper = F.translate(F.upper(F.translate(_c(col), "\u0131", "\ue000")), "\ue000", "\u0131")
    folded = F.translate(F.lower(upper), "\u03c2", "\u03c3")
    return F.trim(F.regexp_replace(folded, r"(?U)\s+", " "), F.lit(" "))


def state_of_location(col) -> Column:
    """Text after the last comma of a free-text location, edge white space removed
    (the whole trimmed text when there is no comma)."""
    return F.btrim(F.element_at(F.split(_c(col), ","), -1), F.lit(" \t\n\u000b\f\r"))


def folder_of(path) -> Column:
    """A path before its last slash; empty without one."""
    p = _c(path)
    return F.when(p.contains("/"), F.regexp_replace(p, r"/[^/]*\z", "")).otherwise("")


def strict_number(col, to_type: str, what: str) -> Column:
    """Parse text as a number of ``to_type``; any non-number fails the job.

    Works the same with ANSI mode on or off.
    """
    raw = _c(col)
    parsed = F.when(raw.rlike(NUMBER), raw.try_cast(to_type))
    return F.when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not a number: '"),
                                         F.coalesce(raw, F.lit("NULL")), F.lit("'")))
                  ).otherwise(parsed)


def user_present(col="userId") -> Column:
    """A user id that is neither NULL nor empty."""
    c = _c(col)
    return c.isNotNull() & (c != "")
