"""Splitting delimited text and strict number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer in the strict sense the log rules use: optional sign, digits, no
# blanks, no decimal point.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def split_keep_inner(text: Column, sep: str, limit: int = -1) -> Column:
    """Split ``text`` on the literal ``sep``, keeping inner empty fields and
    dropping trailing empty ones (the classic Java ``String.split`` rule).

    ``split`` in Spark keeps trailing empties, so trailing separators are
    stripped first: with ``rtrim`` for a one-character separator (no regular
    expression per row), else with an anchored pattern. A positive
    ``limit`` caps the number of pieces; the last one keeps the rest of the
    text.
    """
    esc = re.escape(sep)
    if len(sep) == 1:
        stripped = F.rtrim(text, F.lit(sep))
        pattern = sep if sep not in ".$|()[]{}^?*+\\" else esc
    else:
        stripped = F.regexp_replace(text, f"(?:{esc})+$", "")
        pattern = esc
    return F.split(stripped, pattern, limit)


def field(parts: Column, index: int) -> Column:
    """0-based field of an array, NULL when absent (never an ANSI error)."""
    return F.get(parts, index)


def strict_long(text: Column) -> Column:
    """``text`` as a bigint when it is a plain signed integer within 64 bits,
    else NULL. ``try_cast`` alone would accept surrounding blanks."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """``text`` as an int when it is a plain signed integer within 32 bits."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def computed_once(df, columns: list[str]):
    """Keep ``columns`` of ``df`` behind a one-row generator.

    Filters on parse results would otherwise be pushed below the projection
    that computes them, repeating the whole parse inside the filter (and
    growing generated code past the JVM method limit). A generator over a
    one-element array is a point the optimizer does not push filters
    through, so the parse is evaluated once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in columns]))))
