"""Column expressions and word helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space characters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"
NOT_WHITE_SPACE_RUN = "[^ \\t\\n\\x0B\\f\\r]+"
WHITE_SPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.translate(text, UPPER, LOWER)


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression used inside the lambda of ``transform`` or ``filter`` is
    otherwise computed again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; empty for NULL."""
    def parts(inner: Column) -> Column:
        return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, WHITE_SPACE_RUN))

    return with_value(F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE)), parts)
