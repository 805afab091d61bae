"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(_col(c))


def blank_to_null(c) -> Column:
    """Trim outer spaces and turn an empty result into NULL."""
    t = trim_spaces(c)
    return F.when(t != F.lit(""), t)


def match_text(c) -> Column:
    """Lower-case (Unicode aware) text for match keys.  No trimming: the two
    sides of a match decide their own trimming before this is applied."""
    return F.lower(_col(c))
